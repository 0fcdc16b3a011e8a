-- needs: current_posts
WITH RECURSIVE reached AS (
    SELECT status_id, status_id AS root_id, 0 AS depth, in_reply_to_status_id IS NOT NULL AS broken
    FROM current_posts post
    WHERE NOT EXISTS (FROM current_posts parent WHERE parent.status_id = post.in_reply_to_status_id)
    UNION ALL
    SELECT reply.status_id, root_id, depth + 1, broken
    FROM reached JOIN current_posts reply ON reply.in_reply_to_status_id = reached.status_id
)
SELECT status_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS thread_size, broken
FROM current_posts LEFT JOIN reached USING (status_id)
