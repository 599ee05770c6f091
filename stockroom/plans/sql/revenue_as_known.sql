-- Revenue per month of sale, deduplicated anew over the rows known at each closing.
WITH closings AS (SELECT DISTINCT CAST(date_trunc('month', load_ts) AS DATE) AS closing_month FROM sales_raw),
known AS (
  SELECT c.closing_month, s.*, row_number() OVER (
      PARTITION BY c.closing_month, s.sale_id
      ORDER BY sale_date DESC NULLS LAST, load_ts DESC NULLS LAST, customer_id NULLS LAST, product_id NULLS LAST,
               quantity NULLS LAST, sale_amount NULLS LAST, region NULLS LAST) AS rn
  FROM closings c JOIN sales_raw s ON date_trunc('month', s.load_ts) <= c.closing_month
  WHERE s.quantity IS NOT NULL),
sums AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, closing_month, count(*) AS sales,
         sum(coalesce(CAST(sale_amount AS DECIMAL(18,2)), 0)) AS revenue
  FROM known WHERE rn = 1 GROUP BY ALL)
SELECT month, closing_month, sales, CAST(revenue AS DOUBLE) AS revenue,
       CAST(revenue - lag(revenue) OVER (PARTITION BY month ORDER BY closing_month) AS DOUBLE) AS change
FROM sums
