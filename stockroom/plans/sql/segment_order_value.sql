-- Revenue per order in each value segment, cents kept exact for rounding.
WITH sales_clean AS (SELECT * FROM sales_raw WHERE quantity IS NOT NULL),
groups AS (
  SELECT customer_id, count(DISTINCT sale_id) AS purchases,
         sum(CAST(sale_amount AS DECIMAL(18,2))) AS clv
  FROM sales_clean GROUP BY customer_id),
seg AS (
  SELECT CASE WHEN clv >= 300000 THEN 'High Value' WHEN clv >= 150000 THEN 'Medium Value'
              ELSE 'Low Value' END AS value_segment,
         count(*) AS customers, sum(purchases) AS orders,
         CAST(coalesce(sum(clv), 0) * 100 AS HUGEINT) AS c
  FROM groups GROUP BY 1)
SELECT value_segment, customers, CAST(orders AS BIGINT) AS orders,
       CAST(c AS DOUBLE) / 100 AS revenue,
       CASE WHEN orders = 0 THEN NULL
            ELSE CAST((2 * c + orders) // (2 * orders) AS DOUBLE) / 100 END AS avg_order_value
FROM seg
