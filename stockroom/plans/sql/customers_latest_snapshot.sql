-- All customer rows deduplicated at once: latest signup, then smallest attributes.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY customer_id
      ORDER BY signup_date DESC NULLS LAST, name ASC NULLS LAST, email ASC NULLS LAST,
               city ASC NULLS LAST, state ASC NULLS LAST, phone ASC NULLS LAST) AS rn
  FROM customers_raw WHERE customer_id IS NOT NULL)
SELECT customer_id, name, email, city, state, signup_date, phone,
       email IS NULL AS is_email_missing,
       (SELECT max(load_ts) FROM customers_raw) AS updated_at
FROM ranked WHERE rn = 1
