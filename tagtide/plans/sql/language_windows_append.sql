-- needs: windowed_posts daily_batches
SELECT window_start, window_end, lang, count(*) AS count
FROM windowed_posts JOIN daily_batches ON batch_day = logged_at::DATE
WHERE (window_end <= late_bound) IS NOT TRUE
  AND window_end <= (SELECT max(event_time) - INTERVAL 7 MINUTE FROM json_posts)
GROUP BY ALL
