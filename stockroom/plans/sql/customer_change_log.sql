-- Changed attributes of customers between consecutive loads that hold them.
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY customer_id, load_ts
      ORDER BY signup_date DESC NULLS LAST, name NULLS LAST, email NULLS LAST, city NULLS LAST,
               state NULLS LAST, phone NULLS LAST) AS rn
    FROM customers_raw WHERE customer_id IS NOT NULL) WHERE rn = 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY load_ts) AS k FROM one)
SELECT n.customer_id, n.load_ts AS changed_at, a.attribute,
       CASE a.attribute WHEN 'name' THEN o.name WHEN 'email' THEN o.email WHEN 'city' THEN o.city
         WHEN 'state' THEN o.state WHEN 'phone' THEN o.phone ELSE CAST(o.signup_date AS VARCHAR) END AS old_value,
       CASE a.attribute WHEN 'name' THEN n.name WHEN 'email' THEN n.email WHEN 'city' THEN n.city
         WHEN 'state' THEN n.state WHEN 'phone' THEN n.phone ELSE CAST(n.signup_date AS VARCHAR) END AS new_value
FROM numbered n JOIN numbered o ON o.customer_id = n.customer_id AND o.k = n.k - 1
CROSS JOIN (VALUES ('name'), ('email'), ('city'), ('state'), ('signup_date'), ('phone')) a(attribute)
WHERE old_value IS DISTINCT FROM new_value
