-- Lines, units and revenue per product over rows in part files.
SELECT item_id, product_name, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, sum(total_price) AS revenue
FROM ubs_orders WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
GROUP BY item_id, product_name
