-- Lines whose total differs from quantity times unit price, rounded to cents, by more than 0.005.
WITH v AS (
  SELECT order_id, item_id, quantity, unit_price, total_price,
         round(quantity * unit_price, 2) AS expected_total
  FROM ubs_orders WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet')
    AND quantity IS NOT NULL AND unit_price IS NOT NULL AND total_price IS NOT NULL
)
SELECT * FROM v WHERE abs(total_price - expected_total) > 0.005
