-- Bronze sales naming a customer or product absent from every load of its feed.
SELECT sale_id, customer_id, product_id, sale_date, source_file,
       customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL) AS missing_customer,
       product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_raw WHERE product_id IS NOT NULL) AS missing_product
FROM sales_raw
WHERE (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_raw WHERE customer_id IS NOT NULL))
   OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products_raw WHERE product_id IS NOT NULL))
