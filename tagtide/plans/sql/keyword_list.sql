-- needs: keyword_entries
SELECT file_name, '#' || keyword AS hashtag, count(*) AS entries FROM keyword_entries GROUP BY ALL
