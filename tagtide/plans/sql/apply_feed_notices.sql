-- needs: current_posts
SELECT status_id, user_id, text, if(scrubbed, NULL, geo.latitude) AS latitude,
       if(scrubbed, NULL, geo.longitude) AS longitude, if(scrubbed, NULL, place.name) AS place_name, scrubbed
FROM (
    SELECT *, EXISTS (
        FROM feed_notices n WHERE kind = 'scrub_geo' AND n.user_id = p.user_id AND n.status_id >= p.status_id
    ) AS scrubbed
    FROM current_posts p
    WHERE NOT EXISTS (FROM feed_notices n WHERE kind = 'delete' AND n.status_id = p.status_id)
)
