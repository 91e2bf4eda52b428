-- Current orders that break an order rule, one row per reason.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1),
r AS (
  SELECT order_id, unnest([
    CASE WHEN ship_date < order_date THEN 'shipped before ordered' END,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT person_id FROM people)
         THEN 'unknown customer' END,
    CASE WHEN territory_id IS NULL THEN 'missing territory' END,
    CASE WHEN ship_city IS NULL THEN 'missing ship city' END,
    CASE WHEN length(rtrim(ship_city)) > 30 THEN 'ship city too long' END,
    CASE WHEN total_due <> subtotal + tax_amount + freight THEN 'total mismatch' END]) AS reason
  FROM cur)
SELECT order_id, reason FROM r WHERE reason IS NOT NULL
