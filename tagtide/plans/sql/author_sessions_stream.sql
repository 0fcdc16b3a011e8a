-- needs: json_posts
WITH timed AS (
    SELECT user_id, event_time FROM json_posts WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), starts AS (
    SELECT user_id, event_time AS session_start FROM timed
    QUALIFY (event_time <= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE)
        IS NOT TRUE
)
SELECT timed.user_id, session_start, max(event_time) AS last_post, count(*) AS messages
FROM timed ASOF JOIN starts ON timed.user_id = starts.user_id AND event_time >= session_start
GROUP BY ALL
