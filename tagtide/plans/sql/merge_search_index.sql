-- needs: last_records
WITH stored AS (
    SELECT tweet_id, count(*) OVER (PARTITION BY tweet_id) - 1 AS surplus,
           struct_pack(indexed_at := timezone('UTC', indexed_at), text, favorite_count, retweet_count,
                       created_at := timezone('UTC', created_at), user_id,
                       followers_count := author.followers_count) AS old
    FROM indexed_posts
    QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY indexed_at DESC, doc_key DESC) = 1
), incoming AS (
    SELECT tweet_id, struct_pack(indexed_at := logged_at, text, favorite_count, retweet_count, created_at, user_id,
                                 followers_count := user_followers_count) AS new
    FROM last_records
), decided AS (
    SELECT *, CASE WHEN old IS NULL THEN 'inserted' WHEN new.indexed_at >= old.indexed_at THEN 'updated' ELSE 'kept' END
               AS outcome
    FROM stored FULL JOIN incoming USING (tweet_id)
)
SELECT tweet_id, outcome, unnest(if(outcome = 'kept', old, new)), coalesce(surplus, 0) AS copies_removed FROM decided
