-- needs: last_records
SELECT * EXCLUDE (partition_id, log_offset, logged_at, log_no) FROM last_records
