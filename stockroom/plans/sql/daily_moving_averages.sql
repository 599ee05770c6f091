-- Daily revenue with 7-row and 30-row means; integer cents keep halves exact.
WITH daily AS (
  SELECT sale_date, CAST(sum(CAST(sale_amount AS DECIMAL(18,2))) * 100 AS BIGINT) AS c
  FROM sales_raw WHERE quantity IS NOT NULL GROUP BY sale_date),
framed AS (
  SELECT sale_date, c,
         sum(c) OVER (ORDER BY sale_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS c7,
         count(*) OVER (ORDER BY sale_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
         sum(c) OVER (ORDER BY sale_date NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30,
         count(*) OVER (ORDER BY sale_date NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS n30
  FROM daily)
SELECT sale_date,
       c / 100.0 AS sale_amount,
       ((2 * c7 + n7) // (2 * n7)) / 100.0 AS avg_7d,
       ((2 * c30 + n30) // (2 * n30)) / 100.0 AS avg_30d
FROM framed
ORDER BY sale_date NULLS FIRST
