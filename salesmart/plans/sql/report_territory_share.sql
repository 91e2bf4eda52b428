-- Share of current orders per territory in percent, rounded half away from zero.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
t AS (SELECT count(*) AS total FROM cur),
g AS (SELECT territory_name, count(*) AS n FROM cur WHERE territory_name IS NOT NULL GROUP BY 1)
SELECT g.territory_name,
       CAST(CAST((20000 * g.n + t.total) // (2 * t.total) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS percent
FROM g CROSS JOIN t
