-- Published and quarantined rows per books-mart table.
WITH em AS (SELECT CAST(person_id AS VARCHAR) AS employee_id, first_name, last_name, hire_date, job_title
        FROM people WHERE job_title IS NOT NULL), lt AS (
  SELECT title_id, title, type, price, coalesce(pub_name, 'nepoznat izdavac') AS pub_name,
         pub_city, pub_country
  FROM titles WHERE pub_id IS NOT NULL), st AS (SELECT store_id, store_name, city FROM stores), ss AS (SELECT DISTINCT store_id, ord_num, title_id, ord_date, qty FROM book_sales),
employees_chk AS (SELECT s.*, (coalesce(employee_id IS NULL, FALSE) OR coalesce(first_name IS NULL, FALSE) OR coalesce(last_name IS NULL, FALSE) OR coalesce(hire_date IS NULL, FALSE) OR coalesce(job_title IS NULL, FALSE) OR coalesce(length(rtrim(employee_id)) > 9, FALSE) OR coalesce(length(rtrim(first_name)) > 20, FALSE) OR coalesce(length(rtrim(last_name)) > 20, FALSE) OR coalesce(length(rtrim(job_title)) > 50, FALSE) OR coalesce(_n > 1, FALSE)) AS bad FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(employee_id))) AS _n FROM em) s),
employees_ok AS (SELECT * FROM employees_chk WHERE NOT bad),
titles_chk AS (SELECT s.*, (coalesce(title_id IS NULL, FALSE) OR coalesce(title IS NULL, FALSE) OR coalesce(type IS NULL, FALSE) OR coalesce(length(rtrim(title_id)) > 6, FALSE) OR coalesce(length(rtrim(title)) > 80, FALSE) OR coalesce(length(rtrim(type)) > 12, FALSE) OR coalesce(length(rtrim(pub_name)) > 40, FALSE) OR coalesce(length(rtrim(pub_city)) > 20, FALSE) OR coalesce(length(rtrim(pub_country)) > 30, FALSE) OR coalesce(_n > 1, FALSE)) AS bad FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(title_id))) AS _n FROM lt) s),
titles_ok AS (SELECT * FROM titles_chk WHERE NOT bad),
stores_chk AS (SELECT s.*, (coalesce(store_id IS NULL, FALSE) OR coalesce(length(rtrim(store_id)) > 4, FALSE) OR coalesce(length(rtrim(store_name)) > 40, FALSE) OR coalesce(length(rtrim(city)) > 40, FALSE) OR coalesce(_n > 1, FALSE)) AS bad FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(store_id))) AS _n FROM st) s),
stores_ok AS (SELECT * FROM stores_chk WHERE NOT bad),
store_sales_chk AS (SELECT s.*, (coalesce(store_id IS NULL, FALSE) OR coalesce(ord_num IS NULL, FALSE) OR coalesce(title_id IS NULL, FALSE) OR coalesce(ord_date IS NULL, FALSE) OR coalesce(qty IS NULL, FALSE) OR coalesce(length(rtrim(ord_num)) > 20, FALSE) OR coalesce(length(rtrim(store_id)) > 4, FALSE) OR coalesce(length(rtrim(title_id)) > 6, FALSE) OR coalesce(_n > 1, FALSE) OR coalesce((s.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stores_ok x WHERE lower(rtrim(x.store_id)) = lower(rtrim(s.store_id)))), FALSE) OR coalesce((s.title_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM titles_ok x WHERE lower(rtrim(x.title_id)) = lower(rtrim(s.title_id)))), FALSE)) AS bad FROM (SELECT *, count(*) OVER (PARTITION BY lower(rtrim(ord_num)), lower(rtrim(store_id)), lower(rtrim(title_id))) AS _n FROM ss) s),
store_sales_ok AS (SELECT * FROM store_sales_chk WHERE NOT bad)
SELECT 'employees' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM employees_chk
UNION ALL
SELECT 'titles' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM titles_chk
UNION ALL
SELECT 'stores' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM stores_chk
UNION ALL
SELECT 'store_sales' AS table_name, CAST(count(*) FILTER (WHERE NOT bad) AS BIGINT) AS rows_written, CAST(count(*) FILTER (WHERE bad) AS BIGINT) AS rows_quarantined FROM store_sales_chk
