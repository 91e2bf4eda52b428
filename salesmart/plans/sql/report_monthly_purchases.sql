-- Monthly purchase value, received quantity and heavily rejected lines in 2012.
WITH pl AS (SELECT DISTINCT * FROM purchase_lines)
SELECT CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(line_total) AS DECIMAL(38,4)) AS line_value,
       CAST(sum(received_qty) AS DECIMAL(38,2)) AS received,
       CAST(count(*) FILTER (WHERE rejected_qty > 100) AS BIGINT) AS rejected_lines
FROM pl
WHERE year(order_date) = 2012 AND freight BETWEEN 500 AND 2500
  AND contains(lower(ship_method), 'cargo')
GROUP BY 1
