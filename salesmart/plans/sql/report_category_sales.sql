-- Units and undiscounted value per category for white and black products outside bikes.
WITH dl AS (SELECT DISTINCT * FROM order_lines)
SELECT c.category_name, CAST(sum(dl.order_qty) AS BIGINT) AS units,
       CAST(sum(dl.order_qty * dl.unit_price) AS DECIMAL(38,4)) AS value
FROM dl JOIN products p USING (product_id) JOIN product_classes c USING (subcategory_id)
WHERE lower(rtrim(c.category_name)) NOT IN ('bikes')
  AND lower(rtrim(p.color)) IN ('white', 'black')
GROUP BY c.category_name
HAVING sum(dl.order_qty) < 20000
ORDER BY value DESC
