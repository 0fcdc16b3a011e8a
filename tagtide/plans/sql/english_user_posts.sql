-- needs: json_posts
SELECT partition_id, log_offset, id, text, lang FROM json_posts WHERE contains(lang, 'en')
