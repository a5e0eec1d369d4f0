-- Order numbers whose New York totals differ between the batch and declarative gold tables.
WITH c AS (
  SELECT CASE WHEN regexp_full_match(trim(customer_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(customer_id) AS BIGINT) END AS k, customer_name
  FROM customers
), o AS (
  SELECT *, trim(sales) AS t FROM sales_orders_raw
),
silver AS (
SELECT o.customer_id, c.customer_name,
       CASE WHEN regexp_full_match(o.t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(CASE WHEN regexp_extract(o.t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(o.t, '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS sales,
       CASE WHEN floor(o.order_date / 86400) BETWEEN -719162 AND 2932896
            THEN strftime(make_timestamp(o.order_date * 1000000), '%Y-%m-%d %H:%M:%S') END AS order_date,
       o.order_number, o.unit_price, o.state
FROM o JOIN c ON c.k = o.customer_id
),
live AS (
SELECT o.customer_id, c.customer_name,
       CASE WHEN regexp_full_match(o.t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN TRY_CAST(CASE WHEN regexp_extract(o.t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                               ELSE regexp_extract(o.t, '^([+-]?[0-9]*)', 1) END AS INTEGER) END AS sales,
       CASE WHEN floor(o.order_date / 86400) BETWEEN -719162 AND 2932896
            THEN DATE '1970-01-01' + CAST(floor(o.order_date / 86400) AS INTEGER) END AS order_date,
       o.order_number, o.unit_price, o.state
FROM o LEFT JOIN c ON c.k = o.customer_id
  WHERE o.order_number IS NOT NULL
),
bg AS (SELECT order_number, order_date, state, customer_id, CAST(sum(sales) AS BIGINT) AS ts, sum(unit_price) AS ta
       FROM silver WHERE state = 'NY' GROUP BY order_number, order_date, state, customer_id),
lg AS (SELECT order_number, CAST(sum(sales) AS BIGINT) AS ts, sum(unit_price) AS ta
       FROM live WHERE state = 'NY' GROUP BY order_date, order_number, state, customer_id),
b AS (SELECT order_number, count(*) AS n, sum(ts) AS ts, sum(ta) AS ta FROM bg GROUP BY order_number),
l AS (SELECT order_number, count(*) AS n, sum(ts) AS ts, sum(ta) AS ta FROM lg GROUP BY order_number),
j AS (SELECT coalesce(b.order_number, l.order_number) AS order_number,
             CAST(coalesce(b.n, 0) AS BIGINT) AS batch_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS live_rows,
             CAST(b.ts AS BIGINT) AS batch_total_sales, CAST(l.ts AS BIGINT) AS live_total_sales,
             b.ta AS batch_total_sales_amt, l.ta AS live_total_sales_amt
      FROM b FULL JOIN l ON b.order_number IS NOT DISTINCT FROM l.order_number)
SELECT * FROM j
WHERE batch_rows <> live_rows
   OR batch_total_sales IS DISTINCT FROM live_total_sales
   OR (batch_total_sales_amt IS NULL) <> (live_total_sales_amt IS NULL)
   OR abs(batch_total_sales_amt - live_total_sales_amt) > 1e-6 * greatest(abs(batch_total_sales_amt), abs(live_total_sales_amt))
