-- needs: messages
SELECT phrase, partition_id, log_offset, payload
FROM (SELECT *, unnest(['Artificial Intelligence', 'big data']) AS phrase FROM messages WHERE topic = 'json')
WHERE contains(payload, phrase)
