-- Summary of every seller-mart order with mart lines.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines), os AS (
  SELECT o.order_id, o.order_date, o.ship_date, o.credit_card_id,
         p.first_name AS customer_first_name, p.last_name AS customer_last_name,
         o.ship_city, o.salesperson_id, o.ship_method
  FROM cur o JOIN people p ON p.person_id = o.customer_id), ml AS (
  SELECT dl.*, f.description AS offer_description
  FROM dl JOIN offers f ON f.offer_id = dl.special_offer_id AND f.product_id = dl.product_id)
SELECT os.order_id,
       coalesce(os.customer_first_name, '') || ' ' || coalesce(os.customer_last_name, '') AS customer_name,
       os.ship_city,
       CAST(sum(CAST(CAST(ml.unit_price * ml.order_qty AS DECIMAL(25,4)) * CAST(1 - ml.unit_discount AS DECIMAL(10,4)) AS DECIMAL(25,4))) AS DECIMAL(38,4)) AS discounted_total,
       CASE WHEN os.credit_card_id IS NOT NULL THEN 'Placeno karticom'
            ELSE 'Nije placeno karticom' END AS card_label
FROM os JOIN ml USING (order_id)
GROUP BY os.order_id, os.customer_first_name, os.customer_last_name, os.ship_city, os.credit_card_id
