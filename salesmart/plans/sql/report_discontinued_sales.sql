-- Labels of discontinued non-bike products that sold more than 200 units.
WITH dl AS (SELECT DISTINCT * FROM order_lines),
ended AS (SELECT p.product_id, p.name FROM products p JOIN product_classes c USING (subcategory_id)
          WHERE p.sell_end_date IS NOT NULL AND NOT contains(lower(c.subcategory_name), 'bikes'))
SELECT e.name || ' ' || CAST(sum(dl.order_qty) AS VARCHAR) || ' kom' AS label
FROM dl JOIN ended e USING (product_id)
GROUP BY e.name
HAVING sum(dl.order_qty) > 200
