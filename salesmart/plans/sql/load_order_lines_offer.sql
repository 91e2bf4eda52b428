-- Seller-mart lines with offer text, numbered by order id, then line id.
WITH dl AS (SELECT DISTINCT * FROM order_lines), ml AS (
  SELECT dl.*, f.description AS offer_description
  FROM dl JOIN offers f ON f.offer_id = dl.special_offer_id AND f.product_id = dl.product_id)
SELECT order_id, product_id, unit_price, order_qty, unit_discount, offer_description,
       CAST(row_number() OVER (ORDER BY order_id, line_id) AS BIGINT) AS line_key
FROM ml
