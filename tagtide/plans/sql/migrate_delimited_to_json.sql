-- needs: records
SELECT tweet_id AS id, strftime(records.created_at, '%a %b %d %H:%M:%S +0000 %Y') AS created_at,
       epoch_ms(records.created_at)::VARCHAR AS timestamp_ms, text, user_id, user_name, user_description,
       try_cast(user_followers_count AS INTEGER) AS followers_count
FROM records
WHERE tweet_id IS NOT NULL
