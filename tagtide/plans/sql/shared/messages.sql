-- The messages of both topics, with UTC times, text payloads and a number that follows the log's order.
SELECT topic, partition_id, log_offset, timezone('UTC', logged_at) AS logged_at, decode(payload) AS payload,
       row_number() OVER (PARTITION BY topic ORDER BY logged_at, partition_id, log_offset) AS log_no
FROM (SELECT 'json' AS topic, * FROM json_messages UNION ALL SELECT 'delimited', * FROM delimited_messages)
