-- Over: dedup_sales_by_id, customers_dimension
SELECT signup_month, count(*) AS customers, count(first_day) AS buyers,
       count(*) FILTER (WHERE gap <= 30) AS repeat_30d,
       count(*) FILTER (WHERE gap <= 90) AS repeat_90d,
       count(*) FILTER (WHERE gap <= 180) AS repeat_180d,
       count(*) FILTER (WHERE gap <= 30) / nullif(count(first_day), 0) AS rate_30d,
       count(*) FILTER (WHERE gap <= 90) / nullif(count(first_day), 0) AS rate_90d,
       count(*) FILTER (WHERE gap <= 180) / nullif(count(first_day), 0) AS rate_180d
FROM (
  SELECT CAST(date_trunc('month', c.signup_date) AS DATE) AS signup_month, b.days[1] AS first_day,
         b.days[2] - b.days[1] AS gap
  FROM customers_dimension c
  LEFT JOIN (SELECT customer_id, list(sale_date ORDER BY sale_date) AS days
             FROM dedup_sales_by_id WHERE sale_date IS NOT NULL GROUP BY customer_id) b
    ON b.customer_id = c.customer_id)
GROUP BY signup_month
