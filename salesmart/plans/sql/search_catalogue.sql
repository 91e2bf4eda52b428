WITH entries AS (
  SELECT 'product' AS source, product_id AS number, CAST(product_id AS VARCHAR) AS item_id, name FROM products
  UNION ALL
  SELECT 'title', NULL, title_id, title FROM titles
), framed AS (
  SELECT *, ' ' || trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') || ' ' AS text FROM entries
), listed AS (
  SELECT source, number, item_id, name,
         list_distinct([substr(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS grams
  FROM framed WHERE trim(text, ' ') <> ''
), asked AS (
  SELECT search_text, list_distinct([substr(text, i, 3) FOR i IN range(1, length(text) - 1)]) AS grams
  FROM (VALUES ('Frnt Brakes', ' frnt brakes '), ('silent harbuor', ' silent harbuor ')) AS t(search_text, text)
), scored AS (
  SELECT search_text, source, number, item_id, name, len(list_intersect(listed.grams, asked.grams)) AS shared,
         len(listed.grams) + len(asked.grams) AS total
  FROM listed, asked
), ranked AS (
  SELECT *, shared / (total - shared) AS score, row_number() OVER (
    PARTITION BY search_text ORDER BY shared / (total - shared) DESC, source, number, item_id) AS rank
  FROM scored WHERE shared > 0
)
SELECT search_text, CAST(rank AS INTEGER) AS rank, source, item_id, name, score FROM ranked WHERE rank <= 10
