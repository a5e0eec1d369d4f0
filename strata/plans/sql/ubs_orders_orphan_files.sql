-- Part files the manifest omits, and listed paths that hold no rows.
SELECT _file_path AS file_path, regexp_extract(_file_path, '[^/]*$') AS file_name, 'orphan' AS status,
       count(*) AS row_count
FROM ubs_orders
WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
  AND _file_path NOT IN (SELECT c1 FROM gold_manifest WHERE c1 IS NOT NULL)
GROUP BY _file_path
UNION ALL
SELECT DISTINCT c1, regexp_extract(c1, '[^/]*$'), 'missing', CAST(0 AS BIGINT)
FROM gold_manifest WHERE c1 IS NOT NULL AND c1 NOT IN (SELECT _file_path FROM ubs_orders)
