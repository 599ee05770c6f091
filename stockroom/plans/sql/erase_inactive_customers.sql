WITH dated AS (
    SELECT customer_id, sale_date FROM sales_raw WHERE quantity IS NOT NULL AND sale_date IS NOT NULL
), inactive AS (
    SELECT customer_id AS id FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id
    HAVING (SELECT max(sale_date) FROM dated) - max(sale_date) > 180
)
SELECT customer_id,
       CASE WHEN id IS NULL THEN name END AS name,
       CASE WHEN id IS NULL THEN email END AS email,
       city, state, signup_date,
       CASE WHEN id IS NULL THEN phone END AS phone,
       load_ts, source_file
FROM customers_raw LEFT JOIN inactive ON customer_id = id
