-- needs: json_posts
SELECT partition_id, log_offset, doc IS NOT NULL AS well_formed, doc ->> '$.created_at' AS created_at, id, text, source,
       doc ->> '$.timestamp_ms' AS timestamp_ms, user_id, doc ->> '$.user.name' AS user_name,
       doc ->> '$.user.location' AS user_location, doc ->> '$.user.url' AS user_url,
       doc ->> '$.user.description' AS user_description, followers_count AS user_followers_count,
       counts[1] AS user_friends_count, counts[2] AS user_favourites_count, lang AS user_lang,
       counts[3] AS user_reply_count, counts[4] AS user_retweet_count, counts[5] AS user_favorite_count,
       CASE WHEN json_type(doc, '$.entities.hashtags') = 'ARRAY'
            THEN json_array_length(doc, '$.entities.hashtags')::INTEGER END AS hashtag_count
FROM (
    SELECT *, [
        CASE WHEN json_type(value) LIKE '%BIGINT' THEN try_cast(value AS INTEGER) END
        FOR value IN json_extract(doc, ['$.user.friends_count', '$.user.favourites_count', '$.user.reply_count',
                                        '$.user.retweet_count', '$.user.favorite_count'])
    ] AS counts
    FROM json_posts
)
