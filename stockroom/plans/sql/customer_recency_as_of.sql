-- Days from each customer's last purchase to the latest sale date on file.
WITH sales_clean AS (SELECT * FROM sales_raw WHERE quantity IS NOT NULL),
customers_clean AS (
  SELECT customer_id, name, email, city, state, signup_date, phone,
         CASE WHEN first_load = last_load AND first_load <> (SELECT min(load_ts) FROM customers_raw)
              THEN NULL ELSE email IS NULL END AS is_email_missing,
         last_load AS updated_at
  FROM (SELECT *,
               row_number() OVER (
                 PARTITION BY customer_id
                 ORDER BY load_ts DESC, signup_date DESC NULLS LAST, name ASC NULLS LAST,
                          email ASC NULLS LAST, city ASC NULLS LAST, state ASC NULLS LAST,
                          phone ASC NULLS LAST) AS rn,
               min(load_ts) OVER (PARTITION BY customer_id) AS first_load,
               max(load_ts) OVER (PARTITION BY customer_id) AS last_load
        FROM customers_raw WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
as_of AS (SELECT max(sale_date) AS d FROM sales_raw),
last AS (
  SELECT customer_id, max(sale_date) AS last_purchase_date
  FROM sales_clean WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, l.last_purchase_date,
       CAST(date_diff('day', l.last_purchase_date, (SELECT d FROM as_of)) AS INTEGER) AS days_since_last_purchase,
       CASE WHEN l.customer_id IS NULL THEN 'Never Purchased'
            WHEN date_diff('day', l.last_purchase_date, (SELECT d FROM as_of)) > 180 THEN 'Inactive (180+ days)'
            WHEN date_diff('day', l.last_purchase_date, (SELECT d FROM as_of)) > 90 THEN 'At Risk (90-180 days)'
            WHEN date_diff('day', l.last_purchase_date, (SELECT d FROM as_of)) > 30 THEN 'Declining (30-90 days)'
            ELSE 'Active (0-30 days)' END AS customer_activity_status
FROM customers_clean c LEFT JOIN last l ON c.customer_id = l.customer_id
ORDER BY days_since_last_purchase DESC NULLS LAST
