-- References of the raw tables that point to no parent row.
SELECT 'lines_order' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(order_id AS VARCHAR))) AS k0 FROM order_lines WHERE order_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(order_id AS VARCHAR))) AS k0 FROM order_headers WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'lines_product' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(product_id AS VARCHAR))) AS k0 FROM order_lines WHERE product_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(product_id AS VARCHAR))) AS k0 FROM products WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'lines_offer' AS rule, c.k0 || '|' || c.k1 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(special_offer_id AS VARCHAR))) AS k0, lower(rtrim(CAST(product_id AS VARCHAR))) AS k1 FROM order_lines WHERE special_offer_id IS NOT NULL AND product_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(offer_id AS VARCHAR))) AS k0, lower(rtrim(CAST(product_id AS VARCHAR))) AS k1 FROM offers WHERE TRUE) p WHERE p.k0 = c.k0 AND p.k1 = c.k1)
GROUP BY c.k0, c.k1
UNION ALL
SELECT 'orders_customer' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(customer_id AS VARCHAR))) AS k0 FROM order_headers WHERE customer_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(person_id AS VARCHAR))) AS k0 FROM people WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'orders_salesperson' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(salesperson_id AS VARCHAR))) AS k0 FROM order_headers WHERE salesperson_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(person_id AS VARCHAR))) AS k0 FROM people WHERE person_type = 'SP') p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'products_class' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(subcategory_id AS VARCHAR))) AS k0 FROM products WHERE subcategory_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(subcategory_id AS VARCHAR))) AS k0 FROM product_classes WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'sales_store' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(store_id AS VARCHAR))) AS k0 FROM book_sales WHERE store_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(store_id AS VARCHAR))) AS k0 FROM stores WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'sales_title' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(title_id AS VARCHAR))) AS k0 FROM book_sales WHERE title_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(title_id AS VARCHAR))) AS k0 FROM titles WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'incomes_person' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(person_id AS VARCHAR))) AS k0 FROM incomes WHERE person_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(person_id AS VARCHAR))) AS k0 FROM people WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
UNION ALL
SELECT 'purchases_product' AS rule, c.k0 AS child_value, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT lower(rtrim(CAST(product_id AS VARCHAR))) AS k0 FROM purchase_lines WHERE product_id IS NOT NULL) c
WHERE NOT EXISTS (SELECT 1 FROM (SELECT lower(rtrim(CAST(product_id AS VARCHAR))) AS k0 FROM products WHERE TRUE) p WHERE p.k0 = c.k0)
GROUP BY c.k0
