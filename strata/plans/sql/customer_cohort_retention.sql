-- Share of accounts that order again, by months since their first order.
WITH o AS (
  SELECT customer_id,
         floor(CASE WHEN order_date >= 100000000000 THEN order_date / 1000 ELSE order_date END / 86400) AS day
  FROM sales_orders_raw WHERE customer_id IS NOT NULL
), active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', DATE '1970-01-01' + CAST(day AS INTEGER)) AS DATE) AS month
  FROM o WHERE day BETWEEN -719162 AND 2932896
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(*) AS active_accounts, count(*) / cohort_size AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_later, cohort_size
