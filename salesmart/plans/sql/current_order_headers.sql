-- Latest row of every order in the change feed.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1)
SELECT * FROM cur
