-- needs: json_posts
SELECT followers_count FROM json_posts WHERE followers_count > 100
