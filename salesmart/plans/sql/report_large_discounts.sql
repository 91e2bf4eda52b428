-- Orders whose gross line value exceeds the stored subtotal by more than 2000.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
g AS (SELECT order_id, sum(order_qty * unit_price) AS gross FROM dl GROUP BY order_id)
SELECT o.order_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS customer_name, o.subtotal
FROM cur o JOIN g USING (order_id) JOIN people p ON p.person_id = o.customer_id
WHERE o.subtotal + 2000 < g.gross
ORDER BY o.subtotal DESC
