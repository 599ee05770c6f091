-- Over: dedup_sales_by_id, products_dimension
SELECT month, CAST(sum(a) AS DOUBLE) AS bronze_revenue,
       CAST(coalesce(sum(a) FILTER (WHERE NOT clean), 0) AS DOUBLE) AS no_quantity_revenue,
       CAST(coalesce(sum(a) FILTER (WHERE clean), 0) AS DOUBLE) AS clean_revenue,
       CAST(coalesce(sum(a) FILTER (WHERE clean), 0) - coalesce((
         SELECT sum(CAST(d.sale_amount AS DECIMAL(18,2))) FROM dedup_sales_by_id d
         WHERE CAST(date_trunc('month', d.sale_date) AS DATE) IS NOT DISTINCT FROM r.month), 0) AS DOUBLE)
         AS repeat_revenue,
       CAST(coalesce(sum(a) FILTER (WHERE clean AND n = 0), 0) AS DOUBLE) AS unmatched_revenue,
       CAST(coalesce(sum(a * (n - 1)) FILTER (WHERE clean AND n > 0), 0) AS DOUBLE) AS extra_version_revenue,
       CAST(coalesce(sum(a * n) FILTER (WHERE clean), 0) AS DOUBLE) AS summary_revenue
FROM (
  SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS month, s.quantity IS NOT NULL AS clean,
         coalesce(CAST(s.sale_amount AS DECIMAL(18,2)), 0) AS a, coalesce(v.n, 0) AS n
  FROM sales_raw s
  LEFT JOIN (SELECT product_id, count(*) AS n FROM products_dimension GROUP BY product_id) v
    ON v.product_id = CAST(s.product_id AS VARCHAR)) r
GROUP BY month
