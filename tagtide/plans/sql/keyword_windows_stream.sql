-- needs: windowed_posts keywords
SELECT window_start, window_end, keyword, count(*) AS count
FROM (SELECT window_start, window_end, unnest(tags) AS keyword FROM windowed_posts) JOIN keywords USING (keyword)
GROUP BY ALL
