-- Territory-mart lines numbered by order id, then line id.
WITH dl AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(row_number() OVER (ORDER BY order_id, line_id) AS BIGINT) AS line_key,
       order_id, product_id, unit_price, order_qty, unit_discount
FROM dl
