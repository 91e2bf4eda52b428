-- Quarantined distinct lines with every rule they break.
WITH dl AS (SELECT DISTINCT * FROM order_lines),
r AS (
  SELECT line_id, order_id, unnest([
    CASE WHEN order_id NOT IN (SELECT order_id FROM order_headers) THEN 'unknown order' END,
    CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown product' END,
    CASE WHEN NOT EXISTS (SELECT 1 FROM offers f WHERE f.offer_id = dl.special_offer_id
                          AND f.product_id = dl.product_id) THEN 'unknown offer' END,
    CASE WHEN unit_discount IS NULL THEN 'missing discount' END,
    CASE WHEN order_qty <= 0 THEN 'non-positive quantity' END]) AS reason
  FROM dl)
SELECT line_id, order_id, reason FROM r WHERE reason IS NOT NULL
