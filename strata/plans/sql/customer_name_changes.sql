-- Integer account ids whose customer rows carry two or more distinct non-NULL names.
SELECT TRY_CAST(trim(customer_id) AS BIGINT) AS customer_key, count(*) AS customer_rows,
       count(DISTINCT customer_name) AS distinct_names, min(customer_name) AS first_name,
       max(customer_name) AS last_name
FROM customers WHERE regexp_full_match(trim(customer_id), '[+-]?[0-9]+')
GROUP BY 1 HAVING count(DISTINCT customer_name) >= 2
