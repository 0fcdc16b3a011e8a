-- needs: windowed_posts
SELECT window_start, window_end, user_id, count(DISTINCT id) AS posts,
       min(event_time) AS first_post, max(event_time) AS last_post
FROM windowed_posts
WHERE id IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
HAVING posts >= 5
