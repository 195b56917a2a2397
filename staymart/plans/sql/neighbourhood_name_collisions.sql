-- Names in more than one city or repeated within a city.
WITH features AS (
    SELECT city, f.properties.neighbourhood AS neighbourhood, f.geometry.type AS gtype,
           f.geometry.coordinates AS coords
    FROM (SELECT city, unnest(features) AS f FROM neighbourhood_shapes)
)
SELECT neighbourhood, count(DISTINCT city) AS cities, count(*) AS features
FROM features WHERE neighbourhood IS NOT NULL GROUP BY neighbourhood
HAVING count(DISTINCT city) > 1 OR count(*) > count(DISTINCT city)
