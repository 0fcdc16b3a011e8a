-- needs: current_posts
WITH compared AS (
    SELECT user_id, created_at, status_id, profile, profile IS DISTINCT FROM lag(profile) OVER in_order AS opens
    FROM (
        SELECT *, {name: author.name, description: author.description, url: author.url,
                   location: author.location, lang: author.lang} AS profile
        FROM current_posts WHERE author IS NOT NULL
    )
    WINDOW in_order AS (PARTITION BY user_id ORDER BY created_at, status_id)
), numbered AS (
    SELECT *, (count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at, status_id))::INTEGER
               AS version_no
    FROM compared
)
SELECT user_id, version_no, profile.name, profile.description, profile.url, profile.location, profile.lang,
       min(created_at) AS valid_from, lead(min(created_at)) OVER (PARTITION BY user_id ORDER BY version_no) AS valid_to,
       count(*) AS posts
FROM numbered
GROUP BY user_id, version_no, profile
