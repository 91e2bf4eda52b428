-- Per order day: current orders with a line, their units and discounted value.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, sum(order_qty) AS units, sum(CAST(CAST(unit_price * order_qty AS DECIMAL(25,4)) * CAST(1 - unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4))) AS value FROM dl GROUP BY order_id)
SELECT CAST(cur.order_date AS DATE) AS order_day, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(po.units) AS BIGINT) AS units, CAST(sum(po.value) AS DECIMAL(38,4)) AS discounted_value
FROM po JOIN cur USING (order_id)
GROUP BY 1
