-- Revenue per month and state, without repeated lines, state spellings and wrong date units.
WITH lines AS (
  SELECT DISTINCT * FROM sales_orders_raw
), o AS (
  SELECT *, trim(sales) AS t,
         floor(CASE WHEN order_date >= 100000000000 THEN order_date / 1000 ELSE order_date END / 86400) AS day
  FROM lines
), priced AS (
  SELECT CASE WHEN day BETWEEN -719162 AND 2932896
              THEN CAST(date_trunc('month', DATE '1970-01-01' + CAST(day AS INTEGER)) AS DATE) END AS order_month,
         nullif(upper(trim(translate(state,
           'ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ',
           'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz'))), '') AS state,
         order_number,
         CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
              THEN TRY_CAST(CASE WHEN regexp_extract(t, '^[+-]?([0-9]*)', 1) = '' THEN '0'
                                 ELSE regexp_extract(t, '^([+-]?[0-9]*)', 1) END AS INTEGER) END * unit_price AS amount
  FROM o
)
SELECT order_month, state, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       sum(amount) AS revenue, count(*) - count(amount) AS unpriced_lines
FROM priced GROUP BY order_month, state
