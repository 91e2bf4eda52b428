-- Loaded titles containing 'a', case ignored.
WITH lt AS (
  SELECT title_id, title, type, price, coalesce(pub_name, 'nepoznat izdavac') AS pub_name,
         pub_city, pub_country
  FROM titles WHERE pub_id IS NOT NULL)
SELECT title_id, title FROM lt WHERE contains(lower(title), 'a')
