-- The first 20,000 star-join rows ordered by all six columns, NULLs first.
WITH features AS (
    SELECT city, f.properties.neighbourhood AS neighbourhood, f.geometry.type AS gtype,
           f.geometry.coordinates AS coords
    FROM (SELECT city, unnest(features) AS f FROM neighbourhood_shapes)
),
silver AS (
    SELECT l.*, c.date AS cdate, c.available AS cavail, c.adjusted_price, c.minimum_nights AS cmin,
           c.maximum_nights AS cmax, f.gtype, f.coords
    FROM listings l
    JOIN calendar c ON c.city = l.city AND c.listing_id = l.id
    JOIN features f ON f.city = l.city AND f.neighbourhood = l.neighbourhood_cleansed
),
fact AS (
    SELECT DISTINCT id AS ListingID, id AS PropertyID, host_id AS HostID, neighbourhood_cleansed AS Neighbourhood,
           CAST(try_strptime(cdate, '%Y-%m-%d') AS DATE) AS Date, price, adjusted_price,
           CASE WHEN cavail = 't' THEN 1 ELSE 0 END AS available, number_of_reviews,
           review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
           review_scores_communication, review_scores_location, review_scores_value, cmin, cmax
    FROM silver WHERE host_id IS NOT NULL AND CASE WHEN regexp_full_match(cdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(cdate, '%Y-%m-%d') AS DATE) END IS NOT NULL
),
dim_host AS (SELECT DISTINCT host_id AS HostID, host_name, CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS s,
                    host_listings_count, host_total_listings_count, host_response_time FROM silver),
dim_neighbourhood AS (SELECT DISTINCT neighbourhood_cleansed AS Neighbourhood, city, gtype, coords FROM silver),
dim_date AS (SELECT DISTINCT CASE WHEN regexp_full_match(cdate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(cdate, '%Y-%m-%d') AS DATE) END AS Date FROM silver)
SELECT f.ListingID, f.PropertyID, h.HostID, h.host_name, n.Neighbourhood, d.Date
FROM fact f JOIN dim_host h ON f.HostID = h.HostID JOIN dim_neighbourhood n ON f.Neighbourhood = n.Neighbourhood
JOIN dim_date d ON f.Date = d.Date
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST, 6 NULLS FIRST
LIMIT 20000
