-- needs: messages notices
WITH fields AS (
    SELECT *, string_split(payload, ' !& ') AS f,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
    FROM messages WHERE logged_at >= '2018-12-29'
), numbers AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '-?[0-9]+') THEN try_cast(x AS BIGINT) END FOR x IN f] AS n,
           CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS json_id
    FROM fields
)
SELECT topic, partition_id, log_offset, logged_at::DATE AS log_day,
       CASE WHEN len(f) = 19 AND EXISTS (FROM notices WHERE kind = 'scrub_geo' AND user_id = n[10] AND status_id >= n[1])
            THEN array_to_string(f[1:4] || ['null'] || f[6:], ' !& ') ELSE payload END AS payload
FROM numbers
WHERE NOT EXISTS (FROM notices WHERE kind = 'delete' AND status_id = coalesce(json_id, n[1]))
