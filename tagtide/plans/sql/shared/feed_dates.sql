-- needs: json_posts split_messages
-- Every readable date text of the two topics, with the instant that it names.
SELECT written, try_strptime(part.day || ' ' || part.year || ' ' || part.time, '%b %d %Y %H:%M:%S') - to_minutes(
           CASE part.zone
               WHEN 'UTC' THEN 0 WHEN 'GMT' THEN 0 WHEN 'PST' THEN -480 WHEN 'PDT' THEN -420
               WHEN 'CET' THEN 60 WHEN 'CEST' THEN 120 WHEN 'JST' THEN 540
               ELSE try_cast(part.zone AS INTEGER) // 100 * 60 + try_cast(part.zone AS INTEGER) % 100
           END) AS instant
FROM (
    SELECT written, regexp_extract(
        written, '^[A-Za-z]{3} ([A-Z][a-z]{2} \d\d) (\d\d:\d\d:\d\d) ([+-]\d{4}|[A-Z]{3,4}) (\d{4})$',
        ['day', 'time', 'zone', 'year']) AS part
    FROM (SELECT doc ->> '$.created_at' AS written FROM json_posts
          UNION SELECT unnest([f[7], f[19]]) FROM split_messages)
)
WHERE instant IS NOT NULL
