-- needs: published_records
WITH published AS (
    SELECT status_id AS tweet_id, received_at, string_split(payload, ' !& ') AS fields FROM published_records
), posts AS (
    SELECT tweet_id, count(*) AS published, count(*) FILTER (len(fields) <> 19) AS quarantined,
           arg_max(fields, received_at) FILTER (len(fields) = 19) AS f
    FROM published GROUP BY ALL
)
SELECT tweet_id, published, quarantined, nullif(f[2], 'null') AS text, try_cast(f[4] AS BIGINT) AS retweet_count,
       try_strptime(f[7], '%a %b %d %H:%M:%S UTC %Y') AS created_at, try_cast(f[10] AS BIGINT) AS user_id,
       nullif(f[11], 'null') AS user_name
FROM posts
