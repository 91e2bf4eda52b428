-- One row per authorship.
SELECT title, title_id, unnest(author_ids) AS author_id FROM titles
