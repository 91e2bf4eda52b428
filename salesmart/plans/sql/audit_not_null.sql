-- Null counts of required raw columns.
SELECT 'people' AS table_name, 'last_name' AS column_name, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM people
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'territory_id' AS column_name, CAST(count(*) FILTER (WHERE territory_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'ship_city' AS column_name, CAST(count(*) FILTER (WHERE ship_city IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_discount' AS column_name, CAST(count(*) FILTER (WHERE unit_discount IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM order_lines
UNION ALL
SELECT 'products' AS table_name, 'subcategory_id' AS column_name, CAST(count(*) FILTER (WHERE subcategory_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM products
UNION ALL
SELECT 'titles' AS table_name, 'pub_id' AS column_name, CAST(count(*) FILTER (WHERE pub_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM titles
UNION ALL
SELECT 'incomes' AS table_name, 'net' AS column_name, CAST(count(*) FILTER (WHERE net IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS total_rows FROM incomes
