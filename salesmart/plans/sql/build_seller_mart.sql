-- Published and quarantined rows per seller-mart table.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines), sp AS (SELECT person_id AS salesperson_id, first_name, last_name, job_title, unnest(emails) AS email
        FROM people WHERE person_type = 'SP' AND job_title IS NOT NULL), ps AS (SELECT p.product_id, p.name, p.product_number, p.color, c.subcategory_name
        FROM products p JOIN product_classes c USING (subcategory_id)), os AS (
  SELECT o.order_id, o.order_date, o.ship_date, o.credit_card_id,
         p.first_name AS customer_first_name, p.last_name AS customer_last_name,
         o.ship_city, o.salesperson_id, o.ship_method
  FROM cur o JOIN people p ON p.person_id = o.customer_id), lo AS (
  SELECT dl.order_id, dl.product_id, dl.unit_price, dl.order_qty, dl.unit_discount,
         f.description AS offer_description,
         CAST(row_number() OVER (ORDER BY dl.order_id, dl.line_id) AS BIGINT) AS line_key
  FROM dl JOIN offers f ON f.offer_id = dl.special_offer_id AND f.product_id = dl.product_id),
salespeople_chk AS (SELECT s.*, (coalesce(salesperson_id IS NULL, FALSE) OR coalesce(first_name IS NULL, FALSE) OR coalesce(last_name IS NULL, FALSE) OR coalesce(job_title IS NULL, FALSE) OR coalesce(length(rtrim(first_name)) > 50, FALSE) OR coalesce(length(rtrim(last_name)) > 50, FALSE) OR coalesce(length(rtrim(job_title)) > 50, FALSE) OR coalesce(length(rtrim(email)) > 50, FALSE) OR coalesce(_n > 1, FALSE)) AS bad FROM (SELECT *, count(*) OVER (PARTITION BY salesperson_id) AS _n FROM sp) s),
salespeople_ok AS (SELECT * FROM salespeople_chk WHERE NOT bad),
products_chk AS (SELECT s.*, (coalesce(product_id IS NULL, FALSE) OR coalesce(name IS NULL, FALSE) OR coalesce(product_number IS NULL, FALSE) OR coalesce(subcategory_name IS NULL, FALSE) OR coalesce(length(rtrim(name)) > 50, FALSE) OR coalesce(length(rtrim(product_number)) > 25, FALSE) OR coalesce(length(rtrim(color)) > 15, FALSE) OR coalesce(length(rtrim(subcategory_name)) > 50, FALSE)) AS bad FROM (SELECT * FROM ps) s),
products_ok AS (SELECT * FROM products_chk WHERE NOT bad),
orders_chk AS (SELECT s.*, (coalesce(order_id IS NULL, FALSE) OR coalesce(order_date IS NULL, FALSE) OR coalesce(customer_first_name IS NULL, FALSE) OR coalesce(customer_last_name IS NULL, FALSE) OR coalesce(ship_city IS NULL, FALSE) OR coalesce(ship_method IS NULL, FALSE) OR coalesce(length(rtrim(customer_first_name)) > 50, FALSE) OR coalesce(length(rtrim(customer_last_name)) > 50, FALSE) OR coalesce(length(rtrim(ship_city)) > 30, FALSE) OR coalesce(length(rtrim(ship_method)) > 50, FALSE) OR coalesce((s.salesperson_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM salespeople_ok x WHERE x.salesperson_id = s.salesperson_id)), FALSE)) AS bad FROM (SELECT * FROM os) s),
orders_ok AS (SELECT * FROM orders_chk WHERE NOT bad),
order_lines_chk AS (SELECT s.*, (coalesce(order_id IS NULL, FALSE) OR coalesce(product_id IS NULL, FALSE) OR coalesce(unit_price IS NULL, FALSE) OR coalesce(order_qty IS NULL, FALSE) OR coalesce(unit_discount IS NULL, FALSE) OR coalesce(offer_description IS NULL, FALSE) OR coalesce(line_key IS NULL, FALSE) OR coalesce(length(rtrim(offer_description)) > 255, FALSE) OR coalesce((s.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_ok x WHERE x.order_id = s.order_id)), FALSE) OR coalesce((s.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_ok x WHERE x.product_id = s.product_id)), FALSE)) AS bad FROM (SELECT * FROM lo) s),
order_lines_ok AS (SELECT * FROM order_lines_chk WHERE NOT bad)
SELECT 'salespeople' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM salespeople_chk
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM products_chk
UNION ALL
SELECT 'orders' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM orders_chk
UNION ALL
SELECT 'order_lines' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM order_lines_chk
