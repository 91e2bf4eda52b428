WITH bought AS (
  SELECT DISTINCT product_id, order_date, purchase_order_id, line_no, unit_price,
         greatest(received_qty - rejected_qty, 0) AS units
  FROM purchase_lines
),
covered AS (
  SELECT product_id, unit_price, units, units_in_stock - coalesce(sum(units) OVER (
           PARTITION BY product_id ORDER BY order_date DESC, purchase_order_id DESC, line_no DESC
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS needed
  FROM bought JOIN products USING (product_id) WHERE units_in_stock > 0
),
used AS (
  SELECT product_id, sum(greatest(least(units, needed), 0)) AS units,
         sum(greatest(least(units, needed), 0) * unit_price) AS value
  FROM covered GROUP BY product_id
)
SELECT product_id, units_in_stock, CAST(coalesce(value, 0) AS DECIMAL(38,4)) AS stock_value,
       CAST(units_in_stock - coalesce(units, 0) AS DECIMAL(18,2)) AS uncovered_units
FROM products LEFT JOIN used USING (product_id) WHERE units_in_stock > 0
