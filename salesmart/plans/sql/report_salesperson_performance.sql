-- Orders, discounted value and mean discount per salesperson and order year.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines),
po AS (SELECT order_id, sum(CAST(CAST(unit_price * order_qty AS DECIMAL(25,4)) * CAST(1 - unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4))) AS value, sum(unit_discount) AS dsum, count(unit_discount) AS dn
       FROM dl GROUP BY order_id)
SELECT c.salesperson_id, coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS salesperson_name,
       CAST(year(c.order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(po.value) AS DECIMAL(38,4)) AS discounted_value,
       CAST(CAST(sum(po.dsum) AS DECIMAL(38,4)) / sum(po.dn) AS DECIMAL(10,4)) AS mean_discount
FROM cur c JOIN po USING (order_id) JOIN people p ON p.person_id = c.salesperson_id AND p.person_type = 'SP'
GROUP BY c.salesperson_id, p.first_name, p.last_name, year(c.order_date)
