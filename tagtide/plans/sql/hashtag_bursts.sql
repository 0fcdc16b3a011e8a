-- needs: current_posts
WITH hours AS (
    SELECT tag, date_trunc('hour', created_at) AS hour_start, count(*) AS posts, count(DISTINCT user_id) AS authors
    FROM (SELECT *, unnest(marked) AS tag FROM current_posts) GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT coalesce(sum(posts), 0)::BIGINT FROM hours earlier
        WHERE earlier.tag = hours.tag AND earlier.hour_start < hours.hour_start
          AND earlier.hour_start >= hours.hour_start - INTERVAL 24 HOUR
    ) AS prior_posts
    FROM hours
)
SELECT *, 24 * posts / (prior_posts + 24) AS score
FROM compared
WHERE score >= 4 AND authors >= 3 AND hour_start >= (SELECT min(created_at) + INTERVAL 24 HOUR FROM current_posts)
