-- needs: windowed_posts daily_batches
SELECT window_start, window_end, lang, count(*) AS count, count(DISTINCT batch_day) AS updates
FROM windowed_posts JOIN daily_batches ON batch_day = logged_at::DATE
WHERE (window_end <= late_bound) IS NOT TRUE
GROUP BY ALL
