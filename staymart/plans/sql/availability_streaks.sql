-- Per listing: longest runs of consecutive unavailable and available days.
WITH features AS (
    SELECT city, f.properties.neighbourhood AS neighbourhood, f.geometry.type AS gtype,
           f.geometry.coordinates AS coords
    FROM (SELECT city, unnest(features) AS f FROM neighbourhood_shapes)
),
latest AS (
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
cl AS (
    SELECT * FROM ll
    WHERE host_id IS NOT NULL
      AND EXISTS (SELECT 1 FROM features f WHERE f.city = ll.city AND f.neighbourhood = ll.neighbourhood_cleansed)
),
days AS (
    SELECT * FROM (
        SELECT city, listing_id AS key, d, available, adjusted_price, minimum_nights, maximum_nights,
               row_number() OVER (PARTITION BY city, listing_id, d
                                  ORDER BY available ASC NULLS LAST, adjusted_price ASC NULLS LAST,
                                           minimum_nights ASC NULLS LAST, maximum_nights ASC NULLS LAST) AS rn
        FROM (SELECT city, listing_id, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d, CASE WHEN available = 't' THEN 1 ELSE 0 END AS available,
                     CASE WHEN regexp_full_match(adjusted_price, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?') THEN TRY_CAST(replace(replace(adjusted_price, '$', ''), ',', '') AS DECIMAL(12,2)) END AS adjusted_price, CASE WHEN regexp_full_match(minimum_nights, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(minimum_nights, '\.0+$', '') AS INTEGER) END AS minimum_nights,
                     CASE WHEN regexp_full_match(maximum_nights, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(maximum_nights, '\.0+$', '') AS INTEGER) END AS maximum_nights FROM calendar)
        WHERE d IS NOT NULL
    ) WHERE rn = 1
),
clean AS (
    SELECT cl.city, cl.id AS listing_id, days.d AS date, cl.host_id, cl.host_is_superhost,
           cl.neighbourhood_cleansed AS neighbourhood, cl.room_type, cl.property_type, cl.accommodates,
           cl.latitude, cl.longitude, cl.amenities, cl.price, days.adjusted_price, days.available,
           days.minimum_nights, days.maximum_nights, cl.number_of_reviews, cl.review_scores_rating, cl.review_scores_accuracy, cl.review_scores_cleanliness, cl.review_scores_checkin, cl.review_scores_communication, cl.review_scores_location, cl.review_scores_value,
           coalesce(days.adjusted_price, cl.price) AS eff
    FROM days JOIN cl ON cl.city = days.city AND CAST(cl.id AS VARCHAR) = days.key
),
clean_listings AS (
    SELECT * FROM cl WHERE EXISTS (SELECT 1 FROM clean c WHERE c.city = cl.city AND c.listing_id = cl.id)
),
runs AS (
    SELECT city, listing_id, available, min(date) AS start_date, max(date) AS end_date,
           CAST(count(*) AS INTEGER) AS nights
    FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY city, listing_id, available ORDER BY date) AS INTEGER)
                 AS island FROM clean)
    GROUP BY city, listing_id, available, island
)
SELECT city, listing_id, CAST(coalesce(max(nights) FILTER (WHERE available = 0), 0) AS INTEGER) AS longest_unavailable,
       CAST(coalesce(max(nights) FILTER (WHERE available = 1), 0) AS INTEGER) AS longest_available
FROM runs GROUP BY city, listing_id
