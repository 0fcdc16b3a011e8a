-- needs: json_posts
SELECT partition_id, log_offset, outcome, if(outcome = 'archived', event_time::DATE, NULL) AS event_day,
       if(outcome = 'archived', id, NULL) AS id, if(outcome = 'archived', text, NULL) AS text
FROM (
    SELECT *, CASE WHEN doc IS NULL THEN 'malformed' WHEN id IS NULL THEN 'no_id'
                   WHEN event_time IS NULL THEN 'no_event_time' ELSE 'archived' END AS outcome
    FROM json_posts
)
