-- For the columns both tables have: distinct values on each side and in both.
WITH l AS (
    SELECT DISTINCT 'city' AS column_name, city AS value FROM listings UNION
    SELECT DISTINCT 'price', price FROM listings UNION
    SELECT DISTINCT 'minimum_nights', minimum_nights FROM listings UNION
    SELECT DISTINCT 'maximum_nights', maximum_nights FROM listings
),
r AS (
    SELECT DISTINCT 'city' AS column_name, city AS value FROM calendar UNION
    SELECT DISTINCT 'price', price FROM calendar UNION
    SELECT DISTINCT 'minimum_nights', minimum_nights FROM calendar UNION
    SELECT DISTINCT 'maximum_nights', maximum_nights FROM calendar
)
SELECT column_name,
       (SELECT count(*) FROM l WHERE l.column_name = n.column_name AND value IS NOT NULL) AS left_distinct,
       (SELECT count(*) FROM r WHERE r.column_name = n.column_name AND value IS NOT NULL) AS right_distinct,
       (SELECT count(*) FROM l JOIN r USING (column_name, value) WHERE l.column_name = n.column_name) AS both_distinct
FROM (SELECT DISTINCT column_name FROM l) n
