-- Listings and calendar rows that miss the fact, with their first reason.
WITH features AS (
    SELECT city, f.properties.neighbourhood AS neighbourhood, f.geometry.type AS gtype,
           f.geometry.coordinates AS coords
    FROM (SELECT city, unnest(features) AS f FROM neighbourhood_shapes)
),
lr AS (
    SELECT 'listing' AS source, l.city, l.id AS listing_id, CAST(NULL AS VARCHAR) AS date,
           CASE WHEN NOT EXISTS (SELECT 1 FROM calendar c WHERE c.city = l.city AND c.listing_id = l.id
                                 AND regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(c.date, '%Y-%m-%d') IS NOT NULL) THEN 'no_calendar'
                WHEN NOT EXISTS (SELECT 1 FROM features f WHERE f.city = l.city AND f.neighbourhood = l.neighbourhood_cleansed) THEN 'no_boundary'
                WHEN l.host_id IS NULL THEN 'no_host' END AS reason
    FROM listings l
),
named AS (SELECT l.* FROM listings l
          WHERE EXISTS (SELECT 1 FROM features f WHERE f.city = l.city AND f.neighbourhood = l.neighbourhood_cleansed)),
cr AS (
    SELECT 'calendar' AS source, c.city, c.listing_id, c.date,
           CASE WHEN NOT EXISTS (SELECT 1 FROM listings l WHERE l.city = c.city AND l.id = c.listing_id) THEN 'no_listing'
                WHEN CASE WHEN regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(c.date, '%Y-%m-%d') AS DATE) END IS NULL THEN 'bad_date'
                WHEN NOT EXISTS (SELECT 1 FROM named l WHERE l.city = c.city AND l.id = c.listing_id) THEN 'no_boundary'
                WHEN NOT EXISTS (SELECT 1 FROM named l WHERE l.city = c.city AND l.id = c.listing_id AND l.host_id IS NOT NULL) THEN 'no_host'
           END AS reason
    FROM calendar c
)
SELECT * FROM lr WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM cr WHERE reason IS NOT NULL
