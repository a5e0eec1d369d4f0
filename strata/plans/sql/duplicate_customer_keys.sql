-- Integer account ids held by two or more customer rows, with the order lines they multiply.
WITH k AS (
  SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS customer_key, count(*) AS customer_rows
  FROM customers WHERE regexp_full_match(trim(customer_id), '[+-]?[0-9]+')
  GROUP BY 1 HAVING count(*) >= 2
)
SELECT k.customer_key, CAST(k.customer_rows AS BIGINT) AS customer_rows,
       CAST((SELECT count(*) FROM sales_orders_raw o WHERE o.customer_id = k.customer_key) AS BIGINT) AS order_lines
FROM k
