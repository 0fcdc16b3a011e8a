-- needs: split_messages records
WITH checked AS (
    SELECT partition_id, log_offset, tweet_id, coalesce(len(f), 0)::INTEGER AS field_count, concat_ws(',',
        CASE WHEN tweet_id IS NULL AND f[1] <> 'null' THEN 'tweet_id' END,
        CASE WHEN favorite_count IS NULL AND f[3] <> 'null' THEN 'favorite_count' END,
        CASE WHEN retweet_count IS NULL AND f[4] <> 'null' THEN 'retweet_count' END,
        CASE WHEN created_at IS NULL AND f[7] <> 'null' THEN 'created_at' END,
        CASE WHEN in_reply_to_status_id IS NULL AND f[8] <> 'null' THEN 'in_reply_to_status_id' END,
        CASE WHEN in_reply_to_user_id IS NULL AND f[9] <> 'null' THEN 'in_reply_to_user_id' END,
        CASE WHEN user_id IS NULL AND f[10] <> 'null' THEN 'user_id' END,
        CASE WHEN user_followers_count IS NULL AND f[15] <> 'null' THEN 'user_followers_count' END,
        CASE WHEN user_friends_count IS NULL AND f[16] <> 'null' THEN 'user_friends_count' END,
        CASE WHEN user_favourites_count IS NULL AND f[17] <> 'null' THEN 'user_favourites_count' END,
        CASE WHEN user_statuses_count IS NULL AND f[18] <> 'null' THEN 'user_statuses_count' END,
        CASE WHEN user_created_at IS NULL AND f[19] <> 'null' THEN 'user_created_at' END) AS unreadable
    FROM split_messages LEFT JOIN records USING (partition_id, log_offset)
)
SELECT partition_id, log_offset, field_count,
       CASE WHEN field_count < 19 THEN 'too_few' WHEN field_count > 19 THEN 'too_many'
            WHEN tweet_id IS NULL THEN 'no_id' WHEN unreadable <> '' THEN 'bad_value' END AS reason,
       CASE WHEN field_count = 19 THEN unreadable END AS bad_fields
FROM checked
WHERE reason IS NOT NULL
