WITH notices AS (
    SELECT *, date_trunc('hour', timezone('UTC', received_at)) AS hour_start FROM feed_notices
), delivered AS (
    SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start, count(*) AS posts FROM statuses GROUP BY ALL
), hours AS (
    SELECT hour_start FROM notices UNION SELECT hour_start FROM delivered
), rises AS (
    SELECT h.hour_start, greatest(max(withheld_total), 0)
               - greatest(max(withheld_total) FILTER (n.hour_start < h.hour_start), 0) AS rise
    FROM hours h JOIN notices n ON kind = 'limit' AND n.hour_start <= h.hour_start
    GROUP BY h.hour_start, connection_id
), figures AS (
    SELECT hour_start, coalesce(posts, 0) AS delivered,
           (SELECT coalesce(sum(rise), 0)::BIGINT FROM rises r WHERE r.hour_start = h.hour_start) AS withheld,
           (SELECT count(DISTINCT connection_id) FROM notices n WHERE kind = 'stall' AND n.hour_start = h.hour_start)
               AS stalled_connections
    FROM hours h LEFT JOIN delivered USING (hour_start)
)
SELECT *, delivered / nullif(delivered + withheld, 0) AS coverage FROM figures
