-- needs: json_posts feed_dates
SELECT partition_id, log_offset, event_time, instant AS created_time,
       date_diff('second', instant, event_time) AS gap_seconds
FROM json_posts LEFT JOIN feed_dates ON written = (doc ->> '$.created_at')
