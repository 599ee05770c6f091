-- Non-canonical region spellings with row counts and the nearest canonical region.
WITH counts AS (SELECT region, count(*) AS rows FROM sales_raw GROUP BY region),
odd AS (SELECT * FROM counts WHERE region IS NULL OR region NOT IN ('North', 'South', 'East', 'West', 'Central')),
scored AS (
  SELECT o.region, o.rows, c.name, c.i,
         levenshtein(lower(trim(o.region)), lower(c.name)) AS d
  FROM odd o, (VALUES ('North', 0), ('South', 1), ('East', 2), ('West', 3), ('Central', 4)) AS c(name, i)),
best AS (
  SELECT region, rows, name, d,
         row_number() OVER (PARTITION BY region ORDER BY d NULLS LAST, i) AS rn
  FROM scored)
SELECT region, rows, CASE WHEN d <= 2 THEN name END AS canonical_region, CAST(d AS INTEGER) AS distance
FROM best WHERE rn = 1
