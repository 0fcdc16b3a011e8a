-- needs: keywords
-- The statuses with UTC times, the tags of their text, the tracked ones among these, and their marked tags.
SELECT *, list_intersect(tags, all_keywords) AS tracked
FROM (
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at, timezone('UTC', created_at) AS created_at),
           list_distinct([lower(t) FOR t IN regexp_extract_all(coalesce(text, ''), '#([\p{L}\p{M}\p{Nd}_]+)', 1)])
               AS tags,
           list_distinct([lower(t) FOR t IN coalesce(hashtags, []) IF t <> '']) AS marked,
           (SELECT coalesce(list(keyword), []) FROM keywords) AS all_keywords
    FROM statuses
)
