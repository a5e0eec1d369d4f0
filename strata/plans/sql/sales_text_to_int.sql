-- Each distinct sales text with its value truncated toward zero to a 32-bit int.
WITH d AS (SELECT DISTINCT sales, trim(sales) AS t FROM sales_orders_raw)
SELECT sales,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(t, '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS sales_int
FROM d
