-- One row per order line; re-sent copies are identical.
SELECT DISTINCT * FROM order_lines
