-- needs: json_texts keywords
SELECT id, if(topic IS NULL, 'backfill', 'topic') AS origin, event_time, user_id, text
FROM json_texts
WHERE id IS NOT NULL AND (topic IS NOT NULL OR list_has_any(tags, (SELECT list(keyword) FROM keywords)))
QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_no NULLS LAST, file_name, line_no) = 1
