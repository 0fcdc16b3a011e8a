-- needs: current_posts
SELECT user_lang, post_lang, count(*) AS posts, count(DISTINCT user_id) AS authors,
       count(*) / sum(count(*)) OVER (PARTITION BY user_lang) AS post_share,
       user_lang <> post_lang AND 'und' NOT IN (user_lang, post_lang) AS mismatch
FROM (
    SELECT user_id, coalesce(nullif(lower(trim(split_part(author.lang, '-', 1), ' ')), ''), 'und') AS user_lang,
           coalesce(nullif(lower(trim(split_part(lang, '-', 1), ' ')), ''), 'und') AS post_lang
    FROM current_posts
)
GROUP BY user_lang, post_lang
