-- Per city and amenity: listings offering it and their share of the city's listings.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY city, id ORDER BY last_scraped DESC, scrape_id DESC) AS rn
        FROM listings
    ) WHERE rn = 1
),
ll AS (
    SELECT city, CASE WHEN regexp_full_match(id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(id, '\.0+$', '') AS BIGINT) END AS id, CASE WHEN regexp_full_match(host_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(host_id, '\.0+$', '') AS BIGINT) END AS host_id, host_name, CASE WHEN regexp_full_match(host_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(host_since, '%Y-%m-%d') AS DATE) END AS host_since,
           CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS host_is_superhost, neighbourhood_cleansed, room_type, property_type,
           CASE WHEN regexp_full_match(accommodates, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(accommodates, '\.0+$', '') AS INTEGER) END AS accommodates, CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
           amenities, CASE WHEN regexp_full_match(price, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?') THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS price, CASE WHEN regexp_full_match(number_of_reviews, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(number_of_reviews, '\.0+$', '') AS INTEGER) END AS number_of_reviews,
           CASE WHEN regexp_full_match(last_scraped, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_scraped, '%Y-%m-%d') AS DATE) END AS last_scraped, CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(last_review, '%Y-%m-%d') AS DATE) END AS last_review, license, name,
           CASE WHEN regexp_full_match(review_scores_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_rating AS DECIMAL(5,2)) END AS review_scores_rating, CASE WHEN regexp_full_match(review_scores_accuracy, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_accuracy AS DECIMAL(5,2)) END AS review_scores_accuracy, CASE WHEN regexp_full_match(review_scores_cleanliness, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_cleanliness AS DECIMAL(5,2)) END AS review_scores_cleanliness, CASE WHEN regexp_full_match(review_scores_checkin, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_checkin AS DECIMAL(5,2)) END AS review_scores_checkin, CASE WHEN regexp_full_match(review_scores_communication, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_communication AS DECIMAL(5,2)) END AS review_scores_communication, CASE WHEN regexp_full_match(review_scores_location, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_location AS DECIMAL(5,2)) END AS review_scores_location, CASE WHEN regexp_full_match(review_scores_value, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(review_scores_value AS DECIMAL(5,2)) END AS review_scores_value
    FROM latest
),
per_city AS (SELECT city, count(*) AS n FROM ll GROUP BY city),
offered AS (SELECT DISTINCT city, id, trim(a) AS amenity
            FROM (SELECT city, id, unnest(TRY_CAST(amenities AS JSON)::VARCHAR[]) AS a FROM ll
                  WHERE json_valid(amenities) AND json_type(amenities) = 'ARRAY'))
SELECT o.city, amenity, count(*) AS listings, CAST(count(*) AS DOUBLE) / any_value(p.n) AS share
FROM offered o JOIN per_city p USING (city) GROUP BY o.city, amenity
