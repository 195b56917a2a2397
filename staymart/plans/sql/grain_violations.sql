-- Listing-days held more than once, with the number of distinct full rows.
SELECT city, listing_id, date, count(*) AS copies,
       count(DISTINCT (listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights, city)) AS variants,
       count(DISTINCT (listing_id, date, available, price, adjusted_price, minimum_nights, maximum_nights, city)) > 1 AS conflicting
FROM calendar GROUP BY city, listing_id, date HAVING count(*) > 1
