-- needs: json_posts records
SELECT r.partition_id AS record_partition, r.log_offset AS record_offset, tweet_id,
       j.partition_id AS json_partition, j.log_offset AS json_offset,
       CASE WHEN j.id IS NOT NULL THEN r.text IS NOT DISTINCT FROM j.text END AS same_text,
       CASE WHEN j.id IS NOT NULL THEN r.user_followers_count IS NOT DISTINCT FROM j.followers_count END
           AS same_followers
FROM records r
LEFT JOIN json_posts j
    ON j.id = tweet_id AND j.logged_at BETWEEN r.logged_at - INTERVAL 7 MINUTE AND r.logged_at + INTERVAL 7 MINUTE
WHERE tweet_id IS NOT NULL
