-- Each distinct order epoch with its UTC 'yyyy-MM-dd HH:mm:ss' text (NULL past year 9999).
SELECT order_date,
       CASE WHEN floor(order_date / 86400) BETWEEN -719162 AND 2932896
            THEN strftime(make_timestamp(order_date * 1000000), '%Y-%m-%d %H:%M:%S') END AS order_time
FROM (SELECT DISTINCT order_date FROM sales_orders_raw)
