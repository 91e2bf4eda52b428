WITH current AS (
  SELECT * FROM order_headers
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1
), lines AS (
  SELECT DISTINCT * FROM order_lines
), sold AS (
  SELECT territory_group, territory_name, category_name, CAST(year(order_date) AS INTEGER) AS order_year, order_qty,
         round(CAST(unit_price * order_qty AS DECIMAL(24,4)) * CAST(1 - unit_discount AS DECIMAL(12,4)), 4) AS value
  FROM lines JOIN current USING (order_id) LEFT JOIN products USING (product_id)
  LEFT JOIN product_classes USING (subcategory_id)
)
SELECT territory_group, territory_name, category_name, order_year, [name FOR name IN [
         CASE WHEN grouping(territory_group) = 1 THEN 'territory_group' END,
         CASE WHEN grouping(territory_name) = 1 THEN 'territory_name' END,
         CASE WHEN grouping(category_name) = 1 THEN 'category_name' END,
         CASE WHEN grouping(order_year) = 1 THEN 'order_year' END] IF name IS NOT NULL] AS summed,
       CAST(sum(order_qty) AS BIGINT) AS units, CAST(coalesce(sum(value), 0) AS DECIMAL(38,4)) AS sales_value
FROM sold
GROUP BY GROUPING SETS (
  (territory_group, territory_name, category_name, order_year), (territory_group, territory_name, category_name),
  (territory_group, territory_name, order_year), (territory_group, territory_name),
  (territory_group, category_name, order_year), (territory_group, category_name), (territory_group, order_year),
  (territory_group), (category_name, order_year), (category_name), (order_year), ())
HAVING count(*) > 0
