-- Landed order files with exact repeated lines, and how many extra copies they hold.
WITH f AS (
  SELECT _source_file, count(*) AS row_count,
         count(DISTINCT (order_number, customer_id, order_date, sales, unit_price, state)) AS distinct_rows
  FROM sales_orders_raw GROUP BY _source_file
)
SELECT _source_file, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows
FROM f WHERE row_count > distinct_rows
