SELECT * FROM indexed_posts QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY indexed_at DESC, doc_key DESC) = 1
