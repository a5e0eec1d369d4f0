-- Business columns of rows in part files that the manifest lists.
SELECT order_id, order_date, product_name, quantity, unit_price, total_price, item_id
FROM ubs_orders
WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
  AND _file_path IN (SELECT c1 FROM gold_manifest)
