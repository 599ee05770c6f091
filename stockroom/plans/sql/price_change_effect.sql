-- Over: dedup_sales_by_id, products_dimension
SELECT c.product_id, c.version, c.change_date, c.previous_price, c.new_price,
       coalesce(sum(s.quantity) FILTER (WHERE s.sale_date < c.change_date), 0) AS units_before,
       coalesce(sum(s.quantity) FILTER (WHERE s.sale_date >= c.change_date), 0) AS units_after,
       CAST(coalesce(sum(CAST(s.sale_amount AS DECIMAL(18,2))) FILTER (WHERE s.sale_date < c.change_date), 0)
            AS DOUBLE) AS revenue_before,
       CAST(coalesce(sum(CAST(s.sale_amount AS DECIMAL(18,2))) FILTER (WHERE s.sale_date >= c.change_date), 0)
            AS DOUBLE) AS revenue_after
FROM (SELECT now.product_id, now.version, now.effective_date AS change_date,
             old.price AS previous_price, now.price AS new_price
      FROM products_dimension now
      JOIN products_dimension old ON old.product_id = now.product_id AND old.version = now.version - 1
      WHERE old.price <> now.price) c
LEFT JOIN dedup_sales_by_id s
  ON CAST(s.product_id AS VARCHAR) = c.product_id
 AND s.sale_date BETWEEN c.change_date - 30 AND c.change_date + 29
GROUP BY ALL
