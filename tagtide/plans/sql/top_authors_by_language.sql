-- needs: json_posts
SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY posts DESC, user_id))::INTEGER AS rank_no, user_id, posts,
       max_followers, posts / sum(posts) OVER (PARTITION BY lang) AS post_share
FROM (
    SELECT lang, user_id, count(DISTINCT id) AS posts, max(followers_count) AS max_followers
    FROM json_posts WHERE id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
QUALIFY rank_no <= 10
