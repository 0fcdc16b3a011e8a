SELECT grouping(post_day, lang, follower_band)::INTEGER AS rolled_up, post_day, lang, follower_band,
       count(*) AS posts, count(DISTINCT user_id) AS authors, count(nullif(in_reply_to_status_id, -1)) AS replies,
       sum(coalesce(retweet_count, 0))::BIGINT AS retweets, sum(coalesce(favorite_count, 0))::BIGINT AS favorites
FROM (
    SELECT *, timezone('UTC', created_at)::DATE AS post_day,
           CASE author.followers_count > 100 WHEN true THEN 'over_100' WHEN false THEN 'up_to_100' END AS follower_band
    FROM indexed_posts
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY indexed_at DESC, doc_key DESC) = 1
)
GROUP BY CUBE (post_day, lang, follower_band)
HAVING count(*) > 0
