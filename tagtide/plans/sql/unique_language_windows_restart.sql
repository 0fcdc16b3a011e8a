-- needs: windowed_posts
SELECT window_start, window_end, lang, count(DISTINCT (id, event_time)) AS count
FROM windowed_posts
WHERE id IS NOT NULL
GROUP BY ALL
