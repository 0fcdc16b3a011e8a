-- needs: json_posts
SELECT partition_id, log_offset, tag_position::INTEGER AS tag_position,
       CASE json_type(entity) WHEN 'VARCHAR' THEN entity ->> '$' ELSE entity ->> '$.text' END AS hashtag,
       try_cast(regexp_extract(numbers[1], '^-?[0-9]+$') AS INTEGER) AS index_from,
       try_cast(regexp_extract(numbers[2], '^-?[0-9]+$') AS INTEGER) AS index_to
FROM (
    SELECT *, [x::VARCHAR FOR x IN json_extract(entity, '$.indices[*]') IF regexp_matches(x::VARCHAR, '^-?[0-9]')] AS numbers
    FROM (
        SELECT partition_id, log_offset, unnest(entities) AS entity, unnest(range(len(entities))) AS tag_position
        FROM (SELECT *, json_extract(doc, '$.entities.hashtags[*]') AS entities FROM json_posts)
    )
)
WHERE hashtag IS NOT NULL
