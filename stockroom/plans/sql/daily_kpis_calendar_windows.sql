-- Daily revenue with 7-day and 30-day calendar windows.
WITH daily AS (
  SELECT sale_date, date_diff('day', DATE '1970-01-01', sale_date) AS d,
         sum(CAST(sale_amount AS DECIMAL(18,2))) AS s
  FROM sales_raw WHERE quantity IS NOT NULL GROUP BY sale_date)
SELECT sale_date,
       CAST(round(s, 2) AS DOUBLE) AS sale_amount,
       CAST(round(sum(s) OVER (ORDER BY d NULLS FIRST RANGE BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS sale_amount_7d,
       CAST(round(sum(s) OVER (ORDER BY d NULLS FIRST RANGE BETWEEN 29 PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS sale_amount_30d,
       CAST(round(sum(s) OVER (ORDER BY sale_date NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS sale_amount_rt,
       CAST(round(sum(s) OVER (), 2) AS DOUBLE) AS sale_amount_ct
FROM daily
ORDER BY sale_date NULLS FIRST
