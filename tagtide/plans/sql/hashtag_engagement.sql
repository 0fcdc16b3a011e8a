-- needs: json_posts
WITH last_copies AS (
    SELECT id, tags, [
        CASE WHEN json_type(value) LIKE '%BIGINT' THEN try_cast(value AS INTEGER) END
        FOR value IN json_extract(doc, ['$.reply_count', '$.user.reply_count', '$.retweet_count',
                                        '$.user.retweet_count',
                                        '$.favorite_count', '$.user.favorite_count'])
    ] AS n
    FROM json_posts WHERE id IS NOT NULL
    QUALIFY log_no = max(log_no) OVER (PARTITION BY id)
)
SELECT tag, count(*) AS posts, sum(coalesce(n[1], n[2], 0))::BIGINT AS replies,
       sum(coalesce(n[3], n[4], 0))::BIGINT AS retweets, sum(coalesce(n[5], n[6], 0))::BIGINT AS favorites,
       first(id ORDER BY coalesce(n[3], n[4], 0) DESC, id) AS top_post_id
FROM (SELECT *, unnest(tags) AS tag FROM last_copies)
GROUP BY tag
