-- needs: json_posts
-- One batch per day of the log, with the watermark left by the batch before it and by the one before that.
SELECT batch_day,
       max(newest) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 7 MINUTE AS watermark,
       max(newest) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 7 MINUTE AS late_bound
FROM (SELECT logged_at::DATE AS batch_day, max(event_time) AS newest FROM json_posts GROUP BY 1)
WINDOW by_day AS (ORDER BY batch_day)
