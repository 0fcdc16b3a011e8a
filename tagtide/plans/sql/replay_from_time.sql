-- needs: json_posts
WITH starts AS (
    SELECT partition_id, min(log_offset) FILTER (logged_at >= TIMESTAMP '2019-01-01') AS start_offset
    FROM json_posts GROUP BY ALL
)
SELECT starts.partition_id, start_offset, max(log_offset) + 1 AS next_offset, count(log_offset) AS messages,
       count(log_offset) - count(doc) AS malformed, count(DISTINCT id) AS posts
FROM starts LEFT JOIN json_posts ON json_posts.partition_id = starts.partition_id AND log_offset >= start_offset
GROUP BY ALL
