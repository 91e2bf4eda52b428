-- Loaded titles where each field takes the value of the last patch that sets it.
WITH lt AS (
  SELECT title_id, title, type, price, coalesce(pub_name, 'nepoznat izdavac') AS pub_name,
         pub_city, pub_country
  FROM titles WHERE pub_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM title_patches),
o AS (SELECT lower(rtrim(title_id)) AS k,
         arg_max(title, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE title IS NOT NULL) AS title,
         arg_max(type, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE type IS NOT NULL) AS type,
         arg_max(price, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE price IS NOT NULL) AS price,
         arg_max(pub_name, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE pub_name IS NOT NULL) AS pub_name,
         arg_max(pub_city, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE pub_city IS NOT NULL) AS pub_city,
         arg_max(pub_country, epoch_us(requested_at)::HUGEINT * 1000000000000 + patch_id) FILTER (WHERE pub_country IS NOT NULL) AS pub_country
      FROM p GROUP BY 1)
SELECT lt.title_id, coalesce(o.title, lt.title) AS title, coalesce(o.type, lt.type) AS type, coalesce(o.price, lt.price) AS price, coalesce(o.pub_name, lt.pub_name) AS pub_name, coalesce(o.pub_city, lt.pub_city) AS pub_city, coalesce(o.pub_country, lt.pub_country) AS pub_country
FROM lt LEFT JOIN o ON o.k = lower(rtrim(lt.title_id))
