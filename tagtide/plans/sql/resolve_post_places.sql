-- needs: current_posts
WITH posts AS (
    SELECT *, place.name IS NOT NULL AND place.country_code IS NOT NULL AS geotagged,
           nullif(lower(trim(author.location, ' ')), '') AS home
    FROM current_posts
), known AS (
    SELECT place.name AS name, place.country_code AS code, count(*) AS tagged FROM posts WHERE geotagged GROUP BY ALL
), placed AS (
    SELECT user_id, geotagged, if(geotagged, place.name, name) AS place_name,
           if(geotagged, place.country_code, code) AS country_code
    FROM posts LEFT JOIN known ON home IN (lower(trim(name, ' ')), lower(trim(name || ', ' || code, ' ')))
    QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY tagged DESC, code, name) = 1
)
SELECT place_name, country_code, count(*) AS posts, count(*) FILTER (geotagged) AS geotagged_posts,
       count(DISTINCT user_id) AS authors
FROM placed
GROUP BY ALL
