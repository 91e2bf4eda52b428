-- Loaded territory-mart lines with a current order, tagged with the order month.
WITH cur AS (SELECT * FROM order_headers QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC) = 1), dl AS (SELECT DISTINCT * FROM order_lines), ol AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id, line_id) AS BIGINT) AS line_key,
         order_id, product_id, unit_price, order_qty, unit_discount
  FROM dl)
SELECT ol.line_key, ol.order_id, ol.product_id, ol.unit_price, ol.order_qty, ol.unit_discount,
       CAST(date_trunc('month', cur.order_date) AS DATE) AS order_month
FROM ol JOIN cur USING (order_id)
