-- needs: json_posts
SELECT followers_count, count(*) AS count FROM json_posts GROUP BY ALL
