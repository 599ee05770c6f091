-- One cleaned sale per sale id: latest date, latest load, then smallest values.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY sale_id
      ORDER BY sale_date DESC NULLS LAST, load_ts DESC NULLS LAST,
               customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
               sale_amount ASC NULLS LAST, region ASC NULLS LAST) AS rn
  FROM sales_raw WHERE quantity IS NOT NULL)
SELECT sale_id, customer_id, product_id, quantity, sale_amount, sale_date, region,
       (SELECT max(load_ts) FROM sales_raw) AS updated_at
FROM ranked WHERE rn = 1
