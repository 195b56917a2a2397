-- Hosts whose attribute tuples differ across their listings rows.
SELECT host_id,
       count(DISTINCT (host_name, host_is_superhost, host_listings_count, host_total_listings_count, host_response_time)) AS variants,
       count(DISTINCT (city, id)) AS listings
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id
HAVING count(DISTINCT (host_name, host_is_superhost, host_listings_count, host_total_listings_count, host_response_time)) > 1
