-- Every version of every order, and when the next one replaced it.
SELECT *, lead(modified_at) OVER (PARTITION BY order_id ORDER BY modified_at) AS valid_to
FROM (SELECT DISTINCT * FROM order_headers)
