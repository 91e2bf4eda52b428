-- Units sold per normalised title id over distinct sales rows.
SELECT upper(rtrim(title_id)) AS title_id, CAST(sum(qty) AS BIGINT) AS quantity
FROM (SELECT DISTINCT * FROM book_sales) s
GROUP BY 1
