-- Lines keyed in two batches: modified before 2013 first, then the rest.
WITH dl AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT *, modified_at < TIMESTAMP '2013-01-01' AS early FROM dl),
n1 AS (SELECT count(*) AS n FROM b WHERE early)
SELECT CAST(CASE WHEN early THEN 0 ELSE n1.n END
            + row_number() OVER (PARTITION BY early ORDER BY order_id, line_id) AS BIGINT) AS line_key,
       line_id, order_id, product_id, unit_price, order_qty, unit_discount
FROM b CROSS JOIN n1
