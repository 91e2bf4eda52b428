WITH current AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
),
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM current WHERE customer_id IS NOT NULL
),
won AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM won GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_after,
       count(*) AS customers, cohort_size,
       CAST((20000 * count(*) + cohort_size) // (2 * cohort_size) / 100 AS DECIMAL(18,2)) AS percent
FROM active JOIN won USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
