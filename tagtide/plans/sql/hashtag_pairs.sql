-- needs: current_posts
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS posts
    FROM (SELECT status_id, unnest(marked) AS tag FROM current_posts)
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS together, a.posts AS posts_a, b.posts AS posts_b,
       count(*) * (SELECT count(DISTINCT status_id) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.status_id = b.status_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.posts, b.posts
HAVING count(*) >= 3
