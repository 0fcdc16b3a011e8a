-- needs: json_posts daily_batches
SELECT batch_day, count(*) AS input_rows, count(*) - count(doc) AS malformed_rows,
       count(doc) - count(event_time) AS no_time_rows, count(*) FILTER (event_time < watermark) AS late_rows,
       max(event_time) AS max_event_time, watermark
FROM json_posts JOIN daily_batches ON batch_day = logged_at::DATE
GROUP BY ALL
