-- Lines per exact raw state text, and whether the exact 'NY' filter keeps them.
SELECT state, count(*) AS line_count, state = 'NY' AS is_exact_ny
FROM sales_orders_raw GROUP BY state
