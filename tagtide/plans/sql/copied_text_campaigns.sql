-- needs: current_posts
WITH worded AS (
    SELECT status_id, user_id, created_at, trim(regexp_replace(
        regexp_replace(lower(text), 'https?://[^ \t\n\r]*', '', 'g'), '[ \t\n\r]+', ' ', 'g'), ' ') AS wording
    FROM current_posts WHERE NOT starts_with(text, 'RT @')
), paused AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY wording ORDER BY created_at, status_id) + INTERVAL 7 MINUTE AS pause
    FROM worded WHERE wording <> ''
)
SELECT wording, min(created_at) AS first_post, max(created_at) AS last_post, count(*) AS posts,
       count(DISTINCT user_id) AS authors, first(user_id ORDER BY created_at, status_id) AS first_user_id
FROM (SELECT *, sum(if(pause, 1, 0)) OVER (PARTITION BY wording ORDER BY created_at, status_id) AS run FROM paused)
GROUP BY wording, run
HAVING authors >= 3
