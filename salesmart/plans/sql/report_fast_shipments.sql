-- Orders shipped faster than the truncated mean ship days of all shipped orders.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
s AS (SELECT *, date_diff('day', CAST(order_date AS DATE), CAST(ship_date AS DATE)) AS ship_days
      FROM cur),
m AS (SELECT CASE WHEN count(ship_days) = 0 THEN NULL
                  ELSE CAST(trunc(sum(ship_days) / count(ship_days)) AS BIGINT) END AS mean_days
      FROM s)
SELECT s.order_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS customer_name, s.total_due
FROM s CROSS JOIN m JOIN people p ON p.person_id = s.customer_id
WHERE s.ship_days < m.mean_days
