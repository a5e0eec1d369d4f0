-- Each distinct order epoch with its UTC calendar day (NULL past year 9999).
SELECT order_date,
       CASE WHEN floor(order_date / 86400) BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + CAST(floor(order_date / 86400) AS INTEGER) END AS order_day
FROM (SELECT DISTINCT order_date FROM sales_orders_raw)
