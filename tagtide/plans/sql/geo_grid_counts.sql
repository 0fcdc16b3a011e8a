-- needs: last_records
WITH points AS (
    SELECT user_id, language, try_cast(point.lat AS DOUBLE) AS lat, try_cast(point.lon AS DOUBLE) AS lon
    FROM (
        SELECT *, regexp_extract(
            geo_location, '^GeoLocation\{latitude=(-?\d+(?:\.\d+)?), longitude=(-?\d+(?:\.\d+)?)\}$',
            ['lat', 'lon']) AS point
        FROM last_records
    )
), located AS (
    SELECT *, floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon,
           count(language) OVER (PARTITION BY cell_lat, cell_lon, language) AS language_posts
    FROM points WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)
)
SELECT cell_lat, cell_lon, count(*) AS posts, count(DISTINCT user_id) AS authors,
       first(language ORDER BY language_posts DESC, language) AS top_language
FROM located
GROUP BY ALL
