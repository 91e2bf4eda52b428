WITH assignments AS (
  SELECT person_id, d.department AS department, d.start_date AS s, coalesce(d.end_date, 'infinity'::TIMESTAMP) AS e
  FROM (SELECT person_id, unnest(departments) AS d FROM people)
  WHERE d.department IS NOT NULL AND d.start_date IS NOT NULL
    AND (d.end_date IS NULL OR d.end_date > d.start_date)
), moments AS (
  SELECT department, s AS t FROM assignments UNION SELECT department, e FROM assignments WHERE e < 'infinity'
), counted AS (
  SELECT m.department, m.t, count(DISTINCT a.person_id) AS employees
  FROM moments m LEFT JOIN assignments a ON a.department = m.department AND a.s <= m.t AND m.t < a.e
  GROUP BY m.department, m.t
), changed AS (
  SELECT * FROM counted
  QUALIFY employees IS DISTINCT FROM lag(employees) OVER (PARTITION BY department ORDER BY t)
), periods AS (
  SELECT department, t AS valid_from, lead(t) OVER (PARTITION BY department ORDER BY t) AS valid_to, employees,
         employees = max(employees) OVER (PARTITION BY department) AS is_peak
  FROM changed
)
SELECT * FROM periods WHERE employees > 0
