-- needs: split_messages feed_dates
-- The complete records of the delimited topic, typed.
SELECT partition_id, log_offset, logged_at, log_no,
       n[1] AS tweet_id, s[2] AS text, n[3] AS favorite_count, n[4] AS retweet_count, s[5] AS geo_location,
       s[6] AS language, posted.instant AS created_at, n[8] AS in_reply_to_status_id, n[9] AS in_reply_to_user_id,
       n[10] AS user_id, s[11] AS user_name, s[12] AS user_description, s[13] AS user_url, s[14] AS user_location,
       n[15] AS user_followers_count, n[16] AS user_friends_count, n[17] AS user_favourites_count,
       n[18] AS user_statuses_count, joined.instant AS user_created_at
FROM (
    SELECT *, [nullif(x, 'null') FOR x IN f] AS s,
           [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS n
    FROM split_messages WHERE len(f) = 19
)
LEFT JOIN feed_dates posted ON posted.written = f[7]
LEFT JOIN feed_dates joined ON joined.written = f[19]
