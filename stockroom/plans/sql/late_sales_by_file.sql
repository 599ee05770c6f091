-- Per landing file: rows, undated rows, largest delay and rows later than 1, 30, 150 days.
WITH d AS (
  SELECT source_file, sale_date,
         date_diff('day', sale_date, CAST(timezone('UTC', load_ts) AS DATE)) AS delay
  FROM sales_raw)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE sale_date IS NULL) AS undated_rows,
       CAST(max(delay) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE delay > 1) AS later_than_1d,
       count(*) FILTER (WHERE delay > 30) AS later_than_30d,
       count(*) FILTER (WHERE delay > 150) AS later_than_150d
FROM d GROUP BY source_file
