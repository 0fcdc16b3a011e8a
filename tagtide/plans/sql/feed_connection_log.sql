SELECT connection_id, timezone('UTC', min(received_at)) AS first_notice,
       timezone('UTC', max(received_at)) AS last_notice,
       greatest(max(withheld_total) FILTER (kind = 'limit'), 0) AS withheld,
       count(*) FILTER (kind = 'stall') AS stalls, max(percent_full) FILTER (kind = 'stall') AS fullest_percent,
       count(*) FILTER (kind = 'delete') AS deletions, count(*) FILTER (kind = 'scrub_geo') AS scrubs
FROM (SELECT DISTINCT * FROM feed_notices)
GROUP BY connection_id
