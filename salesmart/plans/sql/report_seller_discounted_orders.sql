-- Orders per salesperson with two or more discounted lines.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
disc AS (SELECT order_id FROM dl WHERE unit_discount > 0 GROUP BY order_id HAVING count(*) >= 2)
SELECT CAST(count(*) AS BIGINT) AS orders, salesperson_id
FROM cur
WHERE year(order_date) IN (2011, 2012)
  AND lower(rtrim(territory_name)) IN ('united kingdom', 'france', 'canada')
  AND salesperson_id IN (SELECT person_id FROM people
                         WHERE person_type = 'SP' AND hire_date IS NOT NULL)
  AND order_id IN (SELECT order_id FROM disc)
GROUP BY salesperson_id
