-- Missing keys, exact copies and repeated keys per bronze feed.
SELECT 'customers_raw' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_key_rows,
       count(DISTINCT customer_id) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers_raw)) AS exact_copy_rows,
       count(customer_id) - count(DISTINCT customer_id) AS repeated_key_rows
FROM customers_raw
UNION ALL
SELECT 'products_raw', count(*), count(*) FILTER (WHERE product_id IS NULL), count(DISTINCT product_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products_raw)),
       count(product_id) - count(DISTINCT product_id)
FROM products_raw
UNION ALL
SELECT 'suppliers_raw', count(*), count(*) FILTER (WHERE supplier_id IS NULL), count(DISTINCT supplier_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers_raw)),
       count(supplier_id) - count(DISTINCT supplier_id)
FROM suppliers_raw
UNION ALL
SELECT 'sales_raw', count(*), count(*) FILTER (WHERE sale_id IS NULL), count(DISTINCT sale_id),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_raw)),
       count(sale_id) - count(DISTINCT sale_id)
FROM sales_raw
