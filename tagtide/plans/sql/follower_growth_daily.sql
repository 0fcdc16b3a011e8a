-- needs: current_posts
SELECT *, last_followers::BIGINT - lag(last_followers) OVER by_day AS follower_change,
       (post_day - lag(post_day) OVER by_day)::INTEGER AS days_since
FROM (
    SELECT user_id, created_at::DATE AS post_day, min(author.followers_count) AS min_followers,
           max(author.followers_count) AS max_followers,
           last(author.followers_count ORDER BY created_at, status_id) AS last_followers
    FROM current_posts WHERE author.followers_count IS NOT NULL GROUP BY ALL
)
WINDOW by_day AS (PARTITION BY user_id ORDER BY post_day)
