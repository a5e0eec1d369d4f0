-- Landed order files with lines more than a week older than their file.
WITH o AS (
  SELECT _source_file, floor(order_date / 86400) AS day,
         regexp_extract(_source_file, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2) AS stamp
  FROM sales_orders_raw
), dated AS (
  SELECT _source_file, CASE WHEN day BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + CAST(day AS INTEGER) END AS order_day,
         CASE WHEN stamp <> '' AND substr(stamp, 1, 4) <> '0000' THEN CAST(try_strptime(stamp, '%Y%m%d') AS DATE) END AS landing_day
  FROM o
)
SELECT _source_file, landing_day, count(*) AS line_count,
       count(*) FILTER (landing_day - order_day > 7) AS late_lines,
       min(order_day) FILTER (landing_day - order_day > 7) AS oldest_order_day,
       count(DISTINCT order_day) FILTER (landing_day - order_day > 7) AS order_days,
       CAST(landing_day - min(order_day) FILTER (landing_day - order_day > 7) AS INTEGER) AS max_days_late
FROM dated GROUP BY _source_file, landing_day HAVING late_lines > 0
