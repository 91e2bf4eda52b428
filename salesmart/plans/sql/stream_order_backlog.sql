WITH current AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
)
SELECT territory_id, count(*) AS orders, CAST(sum(total_due) AS DECIMAL(38,4)) AS backlog_value,
       min(order_date) AS oldest_order
FROM current WHERE ship_date IS NULL GROUP BY territory_id
