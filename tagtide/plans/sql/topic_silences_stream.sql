-- needs: messages
WITH arrivals AS (
    SELECT logged_at, count(*) AS messages FROM messages WHERE topic = 'json' GROUP BY ALL
), pauses AS (
    SELECT lag(logged_at) OVER (ORDER BY logged_at) AS silence_start, logged_at AS silence_end,
           sum(messages) OVER (ORDER BY epoch_us(logged_at) RANGE BETWEEN CURRENT ROW AND 2999999 FOLLOWING) AS backlog
    FROM arrivals
)
SELECT silence_start, silence_end, (epoch_us(silence_end) - epoch_us(silence_start)) // 1000000 AS silent_seconds,
       backlog::BIGINT AS backlog
FROM pauses
WHERE silence_end > silence_start + INTERVAL 7 MINUTE
