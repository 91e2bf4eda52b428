-- Categories with over 50 on-sale products named with two blanks and a digit.
SELECT c.category_name, CAST(count(*) AS BIGINT) AS products
FROM products p JOIN product_classes c USING (subcategory_id)
WHERE p.sell_end_date IS NULL AND regexp_matches(p.name, '[0-9]')
  AND length(rtrim(p.name)) - length(replace(rtrim(p.name), ' ', '')) = 2
GROUP BY c.category_name
HAVING count(*) > 50
