-- Order lines whose account id matches no customer row read as a trimmed integer.
SELECT order_number, customer_id, order_date, sales, unit_price, state
FROM sales_orders_raw o
WHERE customer_id IS NULL OR NOT EXISTS (
  SELECT 1 FROM customers c
  WHERE regexp_full_match(trim(c.customer_id), '[+-]?[0-9]+')
    AND TRY_CAST(trim(c.customer_id) AS BIGINT) = o.customer_id)
