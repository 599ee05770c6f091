-- Cleaned sales: rows with a quantity, stamped with the newest load time.
SELECT sale_id, customer_id, product_id, quantity, sale_amount, sale_date, region,
       (SELECT max(load_ts) FROM sales_raw) AS updated_at
FROM sales_raw
WHERE quantity IS NOT NULL
