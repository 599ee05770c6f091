-- Each customer's dated sales in order with neighbours, first date and position.
WITH sales_clean AS (SELECT * FROM sales_raw WHERE quantity IS NOT NULL),
seq AS (
  SELECT customer_id, sale_id, sale_date, sale_amount,
         row_number() OVER w AS purchase_number,
         lag(sale_date) OVER w AS prev_sale_date,
         lead(sale_date) OVER w AS next_sale_date,
         min(sale_date) OVER (PARTITION BY customer_id) AS first_sale_date
  FROM sales_clean
  WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id
               ORDER BY sale_date ASC NULLS FIRST, sale_id ASC NULLS FIRST, sale_amount ASC NULLS FIRST,
                        product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, region ASC NULLS FIRST))
SELECT *, CAST(date_diff('day', prev_sale_date, sale_date) AS INTEGER) AS gap_days FROM seq
