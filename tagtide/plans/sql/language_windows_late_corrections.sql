-- needs: windowed_posts
SELECT window_start, window_end, lang,
       count(*) FILTER (logged_at < window_end + INTERVAL 7 MINUTE) AS provisional_count,
       count(*) AS final_count, max(logged_at) AS last_arrival
FROM windowed_posts
GROUP BY ALL
HAVING provisional_count <> final_count
