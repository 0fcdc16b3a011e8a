-- needs: json_posts
SELECT lang, count(*) AS count, (row_number() OVER (ORDER BY count(*) DESC, lang NULLS FIRST))::INTEGER AS sort_position
FROM json_posts
GROUP BY lang
