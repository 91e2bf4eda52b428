-- After the whole feed has streamed in: one row per order line.
SELECT DISTINCT * FROM order_lines
