-- needs: windowed_posts
SELECT window_start, window_end, lang, count(*) AS count FROM windowed_posts GROUP BY ALL
