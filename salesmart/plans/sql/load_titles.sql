-- Books-mart titles with publisher data.
WITH lt AS (
  SELECT title_id, title, type, price, coalesce(pub_name, 'nepoznat izdavac') AS pub_name,
         pub_city, pub_country
  FROM titles WHERE pub_id IS NOT NULL)
SELECT * FROM lt
