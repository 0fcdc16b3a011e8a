-- needs: json_posts
SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, tag))::INTEGER AS rank_no,
       tag, count(*) AS count
FROM (SELECT date_trunc('hour', event_time) AS hour_start, unnest(tags) AS tag
      FROM json_posts WHERE event_time IS NOT NULL)
GROUP BY hour_start, tag
QUALIFY rank_no <= 10
