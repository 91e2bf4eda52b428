-- Books-mart employees: people with a job title.
SELECT CAST(person_id AS VARCHAR) AS employee_id, first_name, last_name, hire_date, job_title
FROM people WHERE job_title IS NOT NULL
