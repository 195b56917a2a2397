-- One row per host from its latest scraped row.
SELECT CASE WHEN regexp_full_match(host_id, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(host_id, '\.0+$', '') AS BIGINT) END AS HostID, host_name, CASE WHEN host_is_superhost = 't' THEN 1 ELSE 0 END AS host_is_superhost,
       CASE WHEN regexp_full_match(host_listings_count, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(host_listings_count, '\.0+$', '') AS INTEGER) END AS host_listings_count,
       CASE WHEN regexp_full_match(host_total_listings_count, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_replace(host_total_listings_count, '\.0+$', '') AS INTEGER) END AS host_total_listings_count, host_response_time
FROM (SELECT *, row_number() OVER (PARTITION BY host_id ORDER BY last_scraped DESC, scrape_id DESC, id ASC) AS rn
      FROM listings WHERE host_id IS NOT NULL)
WHERE rn = 1
