-- needs: json_posts feed_dates
SELECT id, event_time, instant AS created_at, text, source, user_id, doc ->> '$.user.name' AS user_name,
       lang AS user_lang, followers_count, coalesce(array_to_string(tags, ','), '') AS tags
FROM json_posts LEFT JOIN feed_dates ON written = (doc ->> '$.created_at')
WHERE id IS NOT NULL
QUALIFY log_no = max(log_no) OVER (PARTITION BY id)
