-- Stock handed out to the lines of unshipped orders, oldest order first.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
opened AS (
  SELECT l.*, coalesce(greatest(p.units_in_stock, 0), 0) - (sum(l.order_qty) OVER (
    PARTITION BY l.product_id ORDER BY cur.order_date NULLS LAST, l.order_id, l.line_id) - l.order_qty) AS available
  FROM (SELECT DISTINCT line_id, order_id, product_id, order_qty FROM order_lines WHERE order_qty > 0) l
  JOIN cur ON cur.order_id = l.order_id AND cur.ship_date IS NULL
  LEFT JOIN products p ON p.product_id = l.product_id),
given AS (SELECT *, CAST(greatest(least(available, order_qty), 0) AS BIGINT) AS allocated_qty FROM opened)
SELECT line_id, order_id, product_id, order_qty, allocated_qty,
       bool_and(allocated_qty = order_qty) OVER (PARTITION BY order_id) AS order_ready
FROM given
