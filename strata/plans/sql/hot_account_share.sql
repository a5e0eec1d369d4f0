-- The ten accounts with the most order lines (ties at the cut kept), with their share
-- of all lines and their lines whose state is exactly 'NY'.
WITH a AS (
  SELECT customer_id, count(*) AS line_count, count(*) FILTER (WHERE state = 'NY') AS ny_lines
  FROM sales_orders_raw GROUP BY customer_id
), r AS (SELECT *, rank() OVER (ORDER BY line_count DESC) AS rk FROM a)
SELECT customer_id, CAST(line_count AS BIGINT) AS line_count,
       line_count / (SELECT count(*) FROM sales_orders_raw) AS line_share,
       CAST(ny_lines AS BIGINT) AS ny_lines
FROM r WHERE rk <= 10
