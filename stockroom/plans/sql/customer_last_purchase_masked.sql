-- The last-purchase report with the email masked for a reader without groups.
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
dated AS (SELECT * FROM sales_clean WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
last_sale AS (
  SELECT customer_id, sale_id AS last_order_id, sale_amount AS last_purchase_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                     ORDER BY sale_date DESC, sale_id DESC, sale_amount DESC NULLS LAST) AS rn
        FROM dated)
  WHERE rn = 1),
totals AS (
  SELECT customer_id, max(sale_date) AS last_purchase_date, count(DISTINCT sale_id) AS total_orders,
         CAST(sum(CAST(sale_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_lifetime_value
  FROM dated GROUP BY customer_id),
report AS (
  SELECT c.customer_id, c.name AS customer_name, c.email, c.city, c.state, c.signup_date,
         t.last_purchase_date, l.last_order_id, l.last_purchase_amount, t.total_orders,
         t.total_lifetime_value,
         CAST(date_diff('day', c.signup_date, t.last_purchase_date) AS INTEGER) AS days_since_last_purchase,
         CASE WHEN t.customer_id IS NULL THEN 'Never Purchased'
              WHEN date_diff('day', t.last_purchase_date, c.signup_date) > 180 THEN 'Inactive (180+ days)'
              WHEN date_diff('day', t.last_purchase_date, c.signup_date) > 90 THEN 'At Risk (90-180 days)'
              WHEN date_diff('day', t.last_purchase_date, c.signup_date) > 30 THEN 'Declining (30-90 days)'
              ELSE 'Active (0-30 days)' END AS customer_activity_status
  FROM customers_clean c
  LEFT JOIN totals t ON c.customer_id = t.customer_id
  LEFT JOIN last_sale l ON c.customer_id = l.customer_id)
SELECT customer_id, customer_name,
       CASE WHEN strpos(email, '@') > 0 THEN '***@' || split_part(email, '@', 2) END AS email,
       city, state, signup_date, last_purchase_date, last_order_id, last_purchase_amount,
       total_orders, total_lifetime_value, days_since_last_purchase, customer_activity_status
FROM report ORDER BY days_since_last_purchase DESC NULLS LAST
