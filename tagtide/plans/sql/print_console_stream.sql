-- needs: windowed_posts daily_batches
SELECT batch_no::INTEGER AS batch_no,
       row_number() OVER (PARTITION BY batch_no ORDER BY window_start DESC, count DESC, lang NULLS FIRST)::INTEGER AS row_no,
       window_start, window_end, lang, count, count(*) OVER (PARTITION BY batch_no) AS table_rows
FROM (
    SELECT batch_no, window_start, window_end, lang, count(*) AS count
    FROM (SELECT batch_day, row_number() OVER (ORDER BY batch_day) - 1 AS batch_no FROM daily_batches)
    JOIN windowed_posts ON logged_at::DATE <= batch_day
    GROUP BY ALL
)
QUALIFY row_no <= 20
