-- Per signup month: customers, buyers, repeat buyers and exact revenue.
WITH ranked AS (
  SELECT *,
         row_number() OVER (
           PARTITION BY customer_id
           ORDER BY load_ts DESC, signup_date DESC NULLS LAST, name ASC NULLS LAST,
                    email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
                    phone ASC NULLS LAST) AS rn
  FROM customers_raw WHERE customer_id IS NOT NULL),
dim AS (SELECT customer_id, signup_date FROM ranked WHERE rn = 1),
per_customer AS (
  SELECT customer_id, count(DISTINCT sale_id) AS orders,
         sum(CAST(sale_amount AS DECIMAL(18,2))) AS revenue
  FROM sales_raw
  WHERE quantity IS NOT NULL AND customer_id IS NOT NULL AND sale_date IS NOT NULL
  GROUP BY customer_id)
SELECT CAST(date_trunc('month', d.signup_date) AS DATE) AS signup_month, count(*) AS customers,
       count(p.orders) AS buyers, count(*) FILTER (WHERE p.orders >= 2) AS repeat_buyers,
       CAST(coalesce(round(sum(p.revenue), 2), 0) AS DOUBLE) AS revenue
FROM dim d LEFT JOIN per_customer p ON d.customer_id = p.customer_id
GROUP BY 1
ORDER BY 1 NULLS FIRST
