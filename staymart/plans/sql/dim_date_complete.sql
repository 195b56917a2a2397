-- Every day from the first to the last valid calendar date.
WITH valid AS (SELECT DISTINCT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM calendar),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM valid WHERE d IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span)
SELECT days.d AS Date, CAST(year(days.d) AS INTEGER) AS Year, CAST(month(days.d) AS INTEGER) AS Month,
       CAST(day(days.d) AS INTEGER) AS Day, CASE WHEN month(days.d) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(days.d) BETWEEN 6 AND 8 THEN 'Summer' WHEN month(days.d) BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS Season, CAST(isodow(days.d) AS INTEGER) AS day_of_week,
       isodow(days.d) IN (6, 7) AS is_weekend, valid.d IS NOT NULL AS observed
FROM days LEFT JOIN valid ON valid.d = days.d
