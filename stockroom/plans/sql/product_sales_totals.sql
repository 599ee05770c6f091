-- Units, exact revenue and distinct orders per sales product id.
SELECT product_id,
       sum(quantity) AS total_quantity_sold,
       CAST(round(sum(CAST(sale_amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS total_revenue,
       count(DISTINCT sale_id) AS total_orders
FROM sales_raw
WHERE quantity IS NOT NULL
GROUP BY product_id
