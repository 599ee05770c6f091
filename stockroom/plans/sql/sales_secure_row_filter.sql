-- Cleaned sales in the five canonical regions, compared exactly.
WITH sales_clean AS (SELECT * FROM sales_raw WHERE quantity IS NOT NULL)
SELECT sale_id, customer_id, product_id, quantity, sale_amount, sale_date, region
FROM sales_clean WHERE region IN ('North', 'South', 'East', 'West', 'Central')
