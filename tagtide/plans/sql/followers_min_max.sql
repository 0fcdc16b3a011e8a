-- needs: json_posts
SELECT min(followers_count) AS min_followers, max(followers_count) AS max_followers FROM json_posts
