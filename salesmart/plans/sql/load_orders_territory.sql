-- Territory-mart orders: current orders with buyer, territory and carrier.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1)
SELECT o.order_id, o.order_date, o.ship_date, p.first_name AS customer_first_name,
       p.last_name AS customer_last_name, o.territory_name, o.territory_group, o.ship_method
FROM cur o JOIN people p ON p.person_id = o.customer_id
WHERE o.territory_id IS NOT NULL
