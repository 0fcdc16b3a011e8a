-- needs: json_texts
SELECT * FROM json_texts WHERE topic = 'json'
