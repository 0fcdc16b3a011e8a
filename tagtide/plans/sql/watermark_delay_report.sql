-- needs: json_posts
WITH timed AS (
    SELECT event_time,
           max(event_time) OVER (ORDER BY epoch_us(logged_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest
    FROM json_posts WHERE event_time IS NOT NULL
)
SELECT delay_minutes, count(event_time) AS messages,
       count(*) FILTER (newest > event_time + to_minutes(delay_minutes)) AS late_messages,
       late_messages / nullif(count(event_time), 0) AS late_share
FROM (SELECT unnest([0, 1, 3, 7, 15, 60, 1440]) AS delay_minutes) LEFT JOIN timed ON true
GROUP BY delay_minutes
