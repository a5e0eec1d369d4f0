-- Lines, distinct orders and revenue per order day over rows in part files.
SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders, sum(total_price) AS revenue
FROM ubs_orders WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
GROUP BY order_date
