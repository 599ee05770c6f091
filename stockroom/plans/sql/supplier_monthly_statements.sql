-- Over: sales_fact_as_sold
SELECT f.supplier_id, any_value(s.supplier_name) AS supplier_name, any_value(s.contact_email) AS contact_email,
       CAST(date_trunc('month', f.sale_date) AS DATE) AS month, f.product_id, count(*) AS sales,
       sum(f.quantity) AS units,
       CAST(coalesce(sum(CAST(f.sale_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS revenue
FROM sales_fact_as_sold f
LEFT JOIN (
    SELECT CAST(supplier_id AS VARCHAR) AS id, supplier_name, contact_email FROM suppliers_raw
    QUALIFY row_number() OVER (PARTITION BY CAST(supplier_id AS VARCHAR) ORDER BY load_ts DESC NULLS LAST,
        supplier_name NULLS LAST, contact_email NULLS LAST, country NULLS LAST) = 1
) s ON s.id = f.supplier_id
WHERE f.supplier_id IS NOT NULL
GROUP BY f.supplier_id, month, f.product_id
