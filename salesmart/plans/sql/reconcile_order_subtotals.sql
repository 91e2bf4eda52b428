-- Current orders whose stored subtotal differs from their discounted line value.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
v AS (SELECT order_id, sum(CAST(CAST(unit_price * order_qty AS DECIMAL(25,4)) * CAST(1 - unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4))) AS line_value
      FROM dl WHERE unit_discount IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.subtotal, CAST(v.line_value AS DECIMAL(38,4)) AS line_value,
       CAST(o.subtotal - v.line_value AS DECIMAL(38,4)) AS difference
FROM cur o JOIN v USING (order_id)
WHERE o.subtotal <> v.line_value
