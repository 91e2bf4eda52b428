-- Products with at least one percent of all units on distinct lines (exact units).
WITH dl AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT product_id, sum(order_qty) AS units FROM dl GROUP BY product_id),
t AS (SELECT sum(units) AS total FROM p)
SELECT p.product_id, CAST(p.units AS DOUBLE) AS approx_units
FROM p CROSS JOIN t WHERE p.units >= 0.01 * t.total
