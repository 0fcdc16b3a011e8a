-- needs: deliveries
SELECT make_timestamp((epoch_us(created_at) // 180000000 - back) * 180000000) AS window_start,
       window_start + INTERVAL 7 MINUTE AS window_end, author.lang AS lang, count(*) AS count
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM deliveries WHERE len(tracked) > 0)
WHERE created_at < window_end
GROUP BY 1, 3
