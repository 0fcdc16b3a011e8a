WITH lines AS (
    SELECT line, CASE WHEN json_valid(line) THEN line END AS value
    FROM (SELECT unnest(regexp_split_to_array(line_text, '[\r\n]')) AS line FROM feed_lines)
    WHERE trim(line, ' ' || chr(9)) <> ''
), objects AS (
    SELECT unnest(CASE
        WHEN json_type(value) = 'OBJECT' THEN [value::JSON]
        WHEN json_type(value) = 'ARRAY' AND len([t FOR t IN json_type(value, '$[*]') IF t <> 'OBJECT']) = 0
            THEN json_extract(value, '$[*]')
        ELSE [NULL] END) AS doc
    FROM lines
)
SELECT CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
       doc ->> '$.created_at' AS created_at, doc ->> '$.timestamp_ms' AS timestamp_ms,
       doc ->> '$.text' AS text, doc ->> '$.source' AS source,
       CASE WHEN json_type(doc, '$.user.id') LIKE '%BIGINT' THEN try_cast(doc ->> '$.user.id' AS BIGINT) END AS user_id,
       doc ->> '$.user.lang' AS user_lang,
       CASE WHEN json_type(doc, '$.user.followers_count') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.user.followers_count' AS INTEGER) END AS followers_count
FROM objects
