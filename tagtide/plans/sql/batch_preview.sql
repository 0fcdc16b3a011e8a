-- needs: messages
SELECT batch_start, (row_number() OVER (PARTITION BY batch_start ORDER BY log_no))::INTEGER AS row_no,
       count(*) OVER (PARTITION BY batch_start) AS batch_size, partition_id, log_offset, payload
FROM (SELECT *, make_timestamp(epoch_us(logged_at) // 3000000 * 3000000) AS batch_start
      FROM messages WHERE topic = 'json')
QUALIFY row_no <= 10
