-- Products that share a published order, with their lift.
WITH b AS (
  SELECT DISTINCT order_id, item_id FROM ubs_orders
  WHERE regexp_full_match(_file_path, '.*[/]part-[^/]*[.]parquet') AND order_id IS NOT NULL AND item_id IS NOT NULL
), n AS (
  SELECT item_id, count(*) AS orders FROM b GROUP BY item_id
), pairs AS (
  SELECT x.item_id AS item_a, y.item_id AS item_b, count(*) AS orders_both
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY ALL
)
SELECT item_a, item_b, orders_both, a.orders AS orders_a, z.orders AS orders_b,
       orders_both * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.orders AS DOUBLE) * z.orders) AS lift
FROM pairs JOIN n a ON a.item_id = item_a JOIN n z ON z.item_id = item_b
