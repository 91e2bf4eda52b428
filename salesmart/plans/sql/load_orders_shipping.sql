-- Seller-mart orders: current orders with buyer, ship city, card and salesperson.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), os AS (
  SELECT o.order_id, o.order_date, o.ship_date, o.credit_card_id,
         p.first_name AS customer_first_name, p.last_name AS customer_last_name,
         o.ship_city, o.salesperson_id, o.ship_method
  FROM cur o JOIN people p ON p.person_id = o.customer_id)
SELECT * FROM os
