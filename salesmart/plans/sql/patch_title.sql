-- Loaded titles after setting type 'business' and price 3 on the smallest title id.
WITH lt AS (
  SELECT title_id, title, type, price, coalesce(pub_name, 'nepoznat izdavac') AS pub_name,
         pub_city, pub_country
  FROM titles WHERE pub_id IS NOT NULL), k AS (SELECT min(title_id) AS id FROM lt)
SELECT lt.title_id, lt.title,
       CASE WHEN lt.title_id = k.id THEN 'business' ELSE lt.type END AS type,
       CASE WHEN lt.title_id = k.id THEN CAST(3 AS DECIMAL(19,4)) ELSE lt.price END AS price,
       lt.pub_name, lt.pub_city, lt.pub_country
FROM lt CROSS JOIN k
