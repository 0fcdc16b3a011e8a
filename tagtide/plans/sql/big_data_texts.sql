-- needs: json_posts
SELECT text FROM json_posts WHERE contains(text, 'big data')
