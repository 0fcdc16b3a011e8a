-- needs: json_posts
SELECT user_id, doc ->> '$.user.name' AS name, doc ->> '$.user.location' AS location,
       doc ->> '$.user.description' AS description, lang, followers_count,
       min(event_time) OVER author AS first_seen, event_time AS last_seen, count(*) OVER author AS messages
FROM json_posts
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
WINDOW author AS (PARTITION BY user_id)
QUALIFY row_number() OVER (author ORDER BY event_time DESC, log_no DESC) = 1
