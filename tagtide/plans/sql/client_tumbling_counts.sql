-- needs: json_posts
SELECT date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       trim(CASE WHEN regexp_matches(source, '>[^<]*<') THEN regexp_extract(source, '>([^<]*)<', 1)
                 ELSE source END, ' ')
           AS client,
       count(*) AS count
FROM json_posts
WHERE event_time IS NOT NULL
GROUP BY 1, 3
