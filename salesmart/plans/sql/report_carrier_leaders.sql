-- Carrier with most orders beside carrier with most units, and whether they agree.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT ship_method_id, min(ship_method) AS name, count(*) AS orders FROM cur
      GROUP BY ship_method_id ORDER BY orders DESC, ship_method_id LIMIT 1),
u AS (SELECT c.ship_method_id, min(c.ship_method) AS name, sum(dl.order_qty) AS units
      FROM dl JOIN cur c USING (order_id)
      GROUP BY c.ship_method_id ORDER BY units DESC, c.ship_method_id LIMIT 1)
SELECT o.name AS orders_carrier, CAST(o.orders AS BIGINT) AS orders, u.name AS units_carrier,
       CAST(u.units AS BIGINT) AS units,
       CASE WHEN o.ship_method_id = u.ship_method_id THEN 'Jedna kompanija'
            ELSE 'Vise kompanija' END AS verdict
FROM o CROSS JOIN u
