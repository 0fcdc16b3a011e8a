-- needs: messages
SELECT topic, partition_id, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) FILTER (step > 1) AS gaps,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(payload) FILTER (copy_no > 1) AS repeats
FROM (
    SELECT *, log_offset - lag(log_offset) OVER (PARTITION BY topic, partition_id ORDER BY log_offset) AS step,
           row_number() OVER (PARTITION BY topic, payload ORDER BY log_no) AS copy_no
    FROM messages
)
GROUP BY topic, partition_id
