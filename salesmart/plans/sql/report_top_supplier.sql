-- Supplier with most units on discounted lines of shipped Seafood orders.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines)
SELECT p.supplier_name, CAST(sum(dl.order_qty) AS BIGINT) AS units
FROM dl JOIN products p USING (product_id) JOIN product_classes c USING (subcategory_id)
     JOIN cur o USING (order_id)
WHERE lower(rtrim(c.category_name)) = 'seafood' AND p.supplier_name IS NOT NULL
  AND o.ship_date IS NOT NULL AND dl.unit_discount > 0
GROUP BY p.supplier_name
ORDER BY units DESC, p.supplier_name ASC
LIMIT 1
