WITH current AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
)
SELECT order_id, customer_id, due_date, ship_date
FROM current
WHERE due_date < (SELECT max(modified_at) FROM order_headers) AND (ship_date IS NULL OR ship_date > due_date)
