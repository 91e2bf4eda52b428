-- Repeated or null key values of the raw tables.
SELECT 'products' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(product_id AS VARCHAR))) AS k0 FROM products) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'people' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(person_id AS VARCHAR))) AS k0 FROM people) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'titles' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(title_id AS VARCHAR))) AS k0 FROM titles) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'stores' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(store_id AS VARCHAR))) AS k0 FROM stores) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'incomes' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(income_id AS VARCHAR))) AS k0 FROM incomes) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'order_lines' AS table_name, coalesce(k0, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(line_id AS VARCHAR))) AS k0 FROM order_lines) s GROUP BY k0 HAVING count(*) > 1 OR bool_or(k0 IS NULL)
UNION ALL
SELECT 'purchase_lines' AS table_name, coalesce(k0, '<null>') || '|' || coalesce(k1, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(purchase_order_id AS VARCHAR))) AS k0, lower(rtrim(CAST(line_no AS VARCHAR))) AS k1 FROM purchase_lines) s GROUP BY k0, k1 HAVING count(*) > 1 OR bool_or(k0 IS NULL OR k1 IS NULL)
UNION ALL
SELECT 'book_sales' AS table_name, coalesce(k0, '<null>') || '|' || coalesce(k1, '<null>') || '|' || coalesce(k2, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(ord_num AS VARCHAR))) AS k0, lower(rtrim(CAST(store_id AS VARCHAR))) AS k1, lower(rtrim(CAST(title_id AS VARCHAR))) AS k2 FROM book_sales) s GROUP BY k0, k1, k2 HAVING count(*) > 1 OR bool_or(k0 IS NULL OR k1 IS NULL OR k2 IS NULL)
UNION ALL
SELECT 'offers' AS table_name, coalesce(k0, '<null>') || '|' || coalesce(k1, '<null>') AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM (SELECT lower(rtrim(CAST(offer_id AS VARCHAR))) AS k0, lower(rtrim(CAST(product_id AS VARCHAR))) AS k1 FROM offers) s GROUP BY k0, k1 HAVING count(*) > 1 OR bool_or(k0 IS NULL OR k1 IS NULL)
