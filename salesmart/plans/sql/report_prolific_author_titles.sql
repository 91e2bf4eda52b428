-- Copies sold per title text for titles with an author of two or more titles.
WITH pairs AS (SELECT DISTINCT title_id, author_id
               FROM (SELECT title_id, unnest(author_ids) AS author_id FROM titles) a),
prolific AS (SELECT author_id FROM pairs GROUP BY author_id HAVING count(*) >= 2),
q AS (SELECT DISTINCT title_id FROM pairs WHERE author_id IN (SELECT author_id FROM prolific)),
s AS (SELECT DISTINCT * FROM book_sales)
SELECT t.title, CAST(sum(s.qty) AS BIGINT) AS quantity
FROM s JOIN titles t ON lower(rtrim(s.title_id)) = lower(rtrim(t.title_id))
WHERE t.title_id IN (SELECT title_id FROM q)
GROUP BY t.title
HAVING sum(s.qty) > 30
