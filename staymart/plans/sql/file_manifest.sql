-- The latest version of each landed data file.
WITH f AS (SELECT * FROM landed_files WHERE NOT contains(path, '.tmp-')
           AND regexp_extract(path, '[^/]*$') <> '_SUCCESS'),
v AS (SELECT path, count(DISTINCT modified_at) AS versions FROM f GROUP BY path),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM f) WHERE rn = 1)
SELECT latest.path, dataset, city, size_bytes, modified_at, versions, size_bytes = 0 AS empty
FROM latest JOIN v USING (path)
