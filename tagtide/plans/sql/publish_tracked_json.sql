-- needs: json_texts keywords
SELECT id, payload FROM json_texts
WHERE file_name IS NOT NULL AND list_has_any(tags, (SELECT list(keyword) FROM keywords))
