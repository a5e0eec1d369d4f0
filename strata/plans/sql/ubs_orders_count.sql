-- Rows visible through the external table.
SELECT count(*) AS row_count FROM ubs_orders WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
