-- Margin per product and order year over the latest purchase price at each sale.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
buy AS (SELECT product_id, order_date, unit_price AS cost FROM purchase_lines
        QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY purchase_order_id DESC, line_no DESC) = 1),
sold AS (SELECT l.product_id, c.order_date, l.order_qty,
                CAST(CAST(l.unit_price * l.order_qty AS DECIMAL(25,4)) * CAST(1 - l.unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4)) AS value
         FROM (SELECT DISTINCT * FROM order_lines WHERE unit_discount IS NOT NULL) l JOIN cur c USING (order_id)),
priced AS (SELECT s.*, b.cost FROM sold s ASOF LEFT JOIN buy b ON s.product_id = b.product_id AND s.order_date >= b.order_date),
totals AS (SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
                  CAST(coalesce(sum(order_qty) FILTER (cost IS NOT NULL), 0) AS BIGINT) AS units,
                  CAST(coalesce(sum(value) FILTER (cost IS NOT NULL), 0) AS DECIMAL(38,4)) AS sales_value,
                  CAST(coalesce(sum(order_qty * cost), 0) AS DECIMAL(38,4)) AS cost_value,
                  CAST(coalesce(sum(order_qty) FILTER (cost IS NULL), 0) AS BIGINT) AS uncosted_units
           FROM priced GROUP BY product_id, year(order_date))
SELECT product_id, order_year, units, sales_value, cost_value, sales_value - cost_value AS margin, uncosted_units FROM totals
