-- Published and quarantined rows per territory-mart table.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines), pc AS (
  SELECT p.product_id, p.name, p.product_number, p.color, c.category_name,
         CAST(coalesce(p.weight, 0) AS DECIMAL(18,2)) AS weight
  FROM products p JOIN product_classes c USING (subcategory_id)), ot AS (
  SELECT o.order_id, o.order_date, o.ship_date, p.first_name AS customer_first_name,
         p.last_name AS customer_last_name, o.territory_name, o.territory_group, o.ship_method
  FROM cur o JOIN people p ON p.person_id = o.customer_id WHERE o.territory_id IS NOT NULL), ol AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, line_id) AS BIGINT) AS line_key,
         order_id, product_id, unit_price, order_qty, unit_discount
  FROM dl),
products_chk AS (SELECT s.*, (coalesce(product_id IS NULL, FALSE) OR coalesce(name IS NULL, FALSE) OR coalesce(product_number IS NULL, FALSE) OR coalesce(category_name IS NULL, FALSE) OR coalesce(length(rtrim(name)) > 50, FALSE) OR coalesce(length(rtrim(product_number)) > 50, FALSE) OR coalesce(length(rtrim(color)) > 15, FALSE) OR coalesce(length(rtrim(category_name)) > 50, FALSE)) AS bad FROM (SELECT * FROM pc) s),
products_ok AS (SELECT * FROM products_chk WHERE NOT bad),
orders_chk AS (SELECT s.*, (coalesce(order_id IS NULL, FALSE) OR coalesce(order_date IS NULL, FALSE) OR coalesce(customer_first_name IS NULL, FALSE) OR coalesce(customer_last_name IS NULL, FALSE) OR coalesce(territory_name IS NULL, FALSE) OR coalesce(territory_group IS NULL, FALSE) OR coalesce(ship_method IS NULL, FALSE) OR coalesce(length(rtrim(customer_first_name)) > 50, FALSE) OR coalesce(length(rtrim(customer_last_name)) > 50, FALSE) OR coalesce(length(rtrim(territory_name)) > 50, FALSE) OR coalesce(length(rtrim(territory_group)) > 50, FALSE) OR coalesce(length(rtrim(ship_method)) > 50, FALSE)) AS bad FROM (SELECT * FROM ot) s),
orders_ok AS (SELECT * FROM orders_chk WHERE NOT bad),
order_lines_chk AS (SELECT s.*, (coalesce(line_key IS NULL, FALSE) OR coalesce(order_id IS NULL, FALSE) OR coalesce(product_id IS NULL, FALSE) OR coalesce(unit_price IS NULL, FALSE) OR coalesce(order_qty IS NULL, FALSE) OR coalesce(unit_discount IS NULL, FALSE) OR coalesce((s.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_ok x WHERE x.order_id = s.order_id)), FALSE) OR coalesce((s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_ok x WHERE x.product_id = s.product_id)), FALSE)) AS bad FROM (SELECT * FROM ol) s),
order_lines_ok AS (SELECT * FROM order_lines_chk WHERE NOT bad)
SELECT 'products' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM products_chk
UNION ALL
SELECT 'orders' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM orders_chk
UNION ALL
SELECT 'order_lines' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM order_lines_chk
