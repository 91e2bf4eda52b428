-- Each author with the smallest author id reachable through shared titles.
WITH RECURSIVE
pairs AS (SELECT DISTINCT title_id, author_id
          FROM (SELECT title_id, unnest(author_ids) AS author_id FROM titles) a),
links AS (SELECT DISTINCT p1.author_id AS src, p2.author_id AS dst
          FROM pairs p1 JOIN pairs p2 USING (title_id)),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON l.src = r.dst)
SELECT src AS author_id, min(dst) AS group_id FROM reach GROUP BY src
