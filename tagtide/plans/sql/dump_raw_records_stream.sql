-- needs: messages
SELECT topic, unnest(string_split(coalesce(payload, 'null'), chr(10))) AS line FROM messages
