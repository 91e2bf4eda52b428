-- Open assignments of staff hired more than 10 calendar years before 2015-01-01.
SELECT d.department AS department, CAST(count(*) AS BIGINT) AS employees
FROM (SELECT unnest(departments) AS d FROM people
      WHERE hire_date IS NOT NULL AND 2015 - year(hire_date) > 10) s
WHERE d.end_date IS NULL
GROUP BY d.department
ORDER BY employees DESC
