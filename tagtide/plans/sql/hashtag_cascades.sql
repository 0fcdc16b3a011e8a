-- needs: current_posts
WITH RECURSIVE adoptions AS (
    SELECT tag, user_id, min(created_at) AS adopted_at
    FROM (SELECT *, unnest(marked) AS tag FROM current_posts) GROUP BY ALL
), sources AS (
    SELECT own.tag, own.user_id, first(other.user_id ORDER BY other.adopted_at DESC, other.user_id) AS source_user_id
    FROM adoptions own
    JOIN current_posts reply ON reply.user_id = own.user_id AND reply.created_at <= own.adopted_at
    JOIN adoptions other
        ON other.user_id = reply.in_reply_to_user_id AND other.tag = own.tag AND other.adopted_at < own.adopted_at
    GROUP BY ALL
), links AS (
    SELECT * FROM adoptions LEFT JOIN sources USING (tag, user_id)
), chains AS (
    SELECT *, user_id AS origin_user_id, 0 AS generation FROM links WHERE source_user_id IS NULL
    UNION ALL
    SELECT links.*, origin_user_id, generation + 1
    FROM chains JOIN links ON links.tag = chains.tag AND links.source_user_id = chains.user_id
)
SELECT * FROM chains
