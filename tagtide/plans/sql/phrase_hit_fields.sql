-- needs: json_posts
SELECT logged_at::DATE AS log_day, phrase, count(*) AS messages,
       count(*) FILTER (contains(payload, phrase)) AS raw_hits,
       count(*) FILTER (contains(text, phrase)) AS text_hits,
       count(*) FILTER (contains(doc ->> '$.user.description', phrase)) AS description_hits,
       count(*) FILTER (contains(payload, phrase) AND contains(text, phrase) IS NOT TRUE) AS raw_only,
       count(*) FILTER (contains(text, phrase) AND NOT contains(payload, phrase)) AS text_only,
       count(*) FILTER (contains(lower(regexp_replace(text, '[^\x00-\x7f]', '?', 'g')), lower(phrase))) AS any_case_hits
FROM (SELECT *, unnest(['Artificial Intelligence', 'big data']) AS phrase FROM json_posts)
GROUP BY ALL
