-- Distinct orders and buyers, counted anew for each period.
WITH dated AS (
  SELECT p.period, CASE p.period WHEN 'day' THEN sale_date WHEN 'all' THEN NULL
           ELSE CAST(date_trunc(p.period, sale_date) AS DATE) END AS period_start, region, sale_id, customer_id
  FROM sales_raw CROSS JOIN (VALUES ('day'), ('month'), ('year'), ('all')) p(period)
  WHERE quantity IS NOT NULL AND (sale_date IS NOT NULL OR p.period = 'all'))
SELECT period, period_start, FALSE AS all_regions, region,
       count(DISTINCT sale_id) AS orders, count(DISTINCT customer_id) AS buyers
FROM dated GROUP BY period, period_start, region
UNION ALL
SELECT period, period_start, TRUE, NULL, count(DISTINCT sale_id), count(DISTINCT customer_id)
FROM dated GROUP BY period, period_start
