-- Distinct sales rows and copies per normalised store id.
SELECT upper(rtrim(store_id)) AS store_id, CAST(count(*) AS BIGINT) AS order_lines,
       CAST(sum(qty) AS BIGINT) AS copies
FROM (SELECT DISTINCT store_id, ord_num, title_id, ord_date, qty FROM book_sales) s
GROUP BY 1
