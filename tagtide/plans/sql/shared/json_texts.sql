-- needs: messages
-- JSON messages and captured lines, decoded. doc is null unless the text is one JSON object.
SELECT *,
       CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
       doc ->> '$.text' AS text,
       doc ->> '$.source' AS source,
       CASE WHEN json_type(doc, '$.user.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.user.id' AS BIGINT) END AS user_id,
       doc ->> '$.user.lang' AS lang,
       CASE WHEN json_type(doc, '$.user.followers_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.user.followers_count' AS INTEGER) END AS followers_count,
       CASE WHEN regexp_full_match(doc ->> '$.timestamp_ms', '[0-9]{1,13}')
            THEN make_timestamp((doc ->> '$.timestamp_ms')::BIGINT // 1000 * 1000000) END AS event_time,
       list_sort(list_distinct([
           lower(t) FOR t IN regexp_extract_all(coalesce(doc ->> '$.text', ''), '#([\p{L}\p{M}\p{Nd}_]+)', 1)
       ])) AS tags
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
    FROM (
        SELECT * FROM messages WHERE topic = 'json'
        UNION ALL BY NAME
        SELECT file_name, line_no, line_text AS payload FROM feed_lines
    )
)
