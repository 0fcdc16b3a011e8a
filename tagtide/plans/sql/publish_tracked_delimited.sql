-- needs: published_records
SELECT status_id AS tweet_id, payload FROM published_records
