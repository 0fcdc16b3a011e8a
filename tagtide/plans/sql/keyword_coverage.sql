-- needs: current_posts keywords
SELECT keyword, count(status_id) AS posts, count(DISTINCT user_id) AS authors,
       count(*) FILTER (len(tracked) = 1) AS sole_posts, max(created_at) AS last_seen
FROM keywords LEFT JOIN (SELECT *, unnest(tracked) AS keyword FROM current_posts) USING (keyword)
GROUP BY ALL
