-- needs: json_posts
-- Each message once for every 7-minute window, sliding by 3 minutes, that holds its event time.
SELECT *, make_timestamp((epoch_us(event_time) // 180000000 - back) * 180000000) AS window_start,
       window_start + INTERVAL 7 MINUTE AS window_end
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM json_posts)
WHERE event_time < window_end
