-- needs: json_posts records
SELECT 'json' AS origin, partition_id, log_offset, id, event_time AS posted_at, text, user_id, followers_count
FROM json_posts WHERE id IS NOT NULL
UNION ALL
SELECT 'delimited', partition_id, log_offset, tweet_id, created_at, text, user_id, user_followers_count
FROM records WHERE tweet_id IS NOT NULL
