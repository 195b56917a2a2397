-- Every calendar row, typed.
SELECT CASE WHEN regexp_full_match(listing_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(listing_id, '\.0+$', '') AS BIGINT) END AS listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, CASE WHEN available = 't' THEN 1 ELSE 0 END AS available,
       CASE WHEN regexp_full_match(price, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?') THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(adjusted_price, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?') THEN TRY_CAST(replace(replace(adjusted_price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS adjusted_price,
       CASE WHEN regexp_full_match(minimum_nights, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(minimum_nights, '\.0+$', '') AS INTEGER) END AS minimum_nights, CASE WHEN regexp_full_match(maximum_nights, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(maximum_nights, '\.0+$', '') AS INTEGER) END AS maximum_nights, city
FROM calendar
