-- needs: records
SELECT * FROM records WHERE tweet_id IS NOT NULL QUALIFY log_no = max(log_no) OVER (PARTITION BY tweet_id)
