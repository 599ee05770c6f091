-- Row count of each bronze feed table.
SELECT 'customers_raw' AS table_name, count(*) AS row_count FROM customers_raw
UNION ALL SELECT 'products_raw', count(*) FROM products_raw
UNION ALL SELECT 'suppliers_raw', count(*) FROM suppliers_raw
UNION ALL SELECT 'sales_raw', count(*) FROM sales_raw
