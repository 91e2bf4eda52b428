WITH current AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
), waits AS (
  SELECT ship_method_id, ship_date IS NOT NULL AS done, date_diff('day', order_date, coalesce(
    ship_date, (SELECT max(modified_at) FROM order_headers))) AS days
  FROM current
), steps AS (
  SELECT ship_method_id, days, count(*) AS shipped,
         (SELECT count(*) FROM waits w WHERE w.ship_method_id = s.ship_method_id AND w.days >= s.days) AS at_risk
  FROM waits s WHERE done GROUP BY ship_method_id, days
)
SELECT ship_method_id, CAST(days AS INTEGER) AS days, at_risk, shipped,
       product(1 - shipped / at_risk) OVER (PARTITION BY ship_method_id ORDER BY days) AS waiting_share
FROM steps
