-- Territory-mart products with category name and zero for a missing weight.
WITH pc AS (
  SELECT p.product_id, p.name, p.product_number, p.color, c.category_name,
         CAST(coalesce(p.weight, 0) AS DECIMAL(18,2)) AS weight
  FROM products p JOIN product_classes c USING (subcategory_id))
SELECT * FROM pc
