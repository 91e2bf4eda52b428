-- Orders, units, discounted value and favourite category per customer.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
bought AS (SELECT c.customer_id, k.category_name, l.order_qty,
                  CAST(CAST(l.unit_price * l.order_qty AS DECIMAL(25,4)) * CAST(1 - l.unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4)) AS value
           FROM (SELECT DISTINCT * FROM order_lines) l JOIN cur c USING (order_id)
           LEFT JOIN products p USING (product_id) LEFT JOIN product_classes k USING (subcategory_id)),
favourite AS (SELECT customer_id, category_name FROM bought WHERE category_name IS NOT NULL GROUP BY customer_id, category_name
              QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(order_qty) DESC, category_name) = 1),
spent AS (SELECT customer_id, sum(order_qty) AS units, sum(value) AS value FROM bought GROUP BY customer_id),
placed AS (SELECT customer_id, count(*) AS orders, min(order_date) AS first_order, max(order_date) AS last_order FROM cur GROUP BY customer_id)
SELECT o.customer_id, coalesce(n.first_name, '') || ' ' || coalesce(n.last_name, '') AS customer_name, o.orders, o.first_order, o.last_order,
       CAST(coalesce(s.units, 0) AS BIGINT) AS units, CAST(coalesce(s.value, 0) AS DECIMAL(38,4)) AS order_value, f.category_name AS top_category
FROM placed o JOIN people n ON n.person_id = o.customer_id LEFT JOIN spent s USING (customer_id) LEFT JOIN favourite f USING (customer_id)
