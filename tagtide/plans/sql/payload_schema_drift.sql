-- needs: json_posts
WITH objects AS (
    SELECT logged_at, unnest(['', 'user.', 'entities.']) AS prefix,
           unnest(json_extract(doc, ['$', '$.user', '$.entities'])) AS object
    FROM json_posts
), fields AS (
    SELECT logged_at, prefix || unnest(json_keys(object)) AS field_path, unnest(json_type(object, '$.*')) AS kind
    FROM objects WHERE json_type(object) = 'OBJECT'
)
SELECT field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       field_path IN (
           'created_at', 'id', 'text', 'source', 'timestamp_ms', 'user', 'user.id', 'user.name', 'user.location',
           'user.url', 'user.description', 'user.followers_count', 'user.friends_count', 'user.favourites_count',
           'user.lang', 'user.reply_count', 'user.retweet_count', 'user.favorite_count', 'entities', 'entities.hashtags'
       ) AS declared,
       count(*) AS messages, min(logged_at) AS first_logged
FROM fields
GROUP BY ALL
