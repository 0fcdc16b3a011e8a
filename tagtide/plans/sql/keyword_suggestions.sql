-- needs: current_posts
WITH untracked AS (
    SELECT * FROM (SELECT tracked, unnest(tags) AS tag FROM current_posts) WHERE NOT list_contains(tracked, tag)
), totals AS (
    SELECT tag, count(*) AS tag_posts, count(*) FILTER (len(tracked) = 0) AS gained_posts FROM untracked GROUP BY ALL
), pairs AS (
    SELECT keyword, tag, count(*) AS together FROM (SELECT unnest(tracked) AS keyword, tag FROM untracked) GROUP BY ALL
)
SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY together DESC, tag))::INTEGER AS suggestion_no,
       tag, together, tag_posts, gained_posts
FROM pairs JOIN totals USING (tag)
WHERE together >= 2
QUALIFY suggestion_no <= 5
