-- Over: dedup_sales_by_id, products_dimension, customers_dimension
SELECT s.sale_id, s.sale_date, s.region, s.customer_id, c.city AS customer_city, c.state AS customer_state,
       s.product_id, p.version AS product_version, p.product_name, p.category, p.price AS list_price,
       p.supplier_id, s.quantity, s.sale_amount
FROM dedup_sales_by_id s
LEFT JOIN products_dimension p
  ON p.product_id = CAST(s.product_id AS VARCHAR) AND p.effective_date <= s.sale_date
 AND (p.end_date IS NULL OR p.end_date > s.sale_date)
LEFT JOIN customers_dimension c ON c.customer_id = s.customer_id
