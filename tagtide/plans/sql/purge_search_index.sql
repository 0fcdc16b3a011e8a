-- needs: notices
SELECT doc_key, timezone('UTC', indexed_at) AS indexed_at, tweet_id, user_id, text,
       if(scrubbed, NULL, geo_location) AS geo_location, author.location AS user_location, scrubbed
FROM (
    SELECT *, EXISTS (
        FROM notices n WHERE kind = 'scrub_geo' AND n.user_id = d.user_id AND n.status_id >= d.tweet_id
    ) AS scrubbed
    FROM indexed_posts d
    WHERE NOT EXISTS (FROM notices n WHERE kind = 'delete' AND n.status_id = d.tweet_id)
)
