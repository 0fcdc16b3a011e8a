-- needs: messages
SELECT *, string_split(payload, ' !& ') AS f FROM messages WHERE topic = 'delimited'
