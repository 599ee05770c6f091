-- Cleaned sales without the audit stamp.
WITH sales_clean AS (SELECT * FROM sales_raw WHERE quantity IS NOT NULL)
SELECT sale_id, customer_id, product_id, quantity, sale_amount, sale_date, region FROM sales_clean
