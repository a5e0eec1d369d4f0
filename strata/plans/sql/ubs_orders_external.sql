-- Typed rows of part files, with each row's file name.
SELECT order_id, order_date, product_name, quantity, unit_price, total_price, item_id,
       regexp_extract(_file_path, '[^/]*$') AS parquet_filename
FROM ubs_orders WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
