-- Seller-mart salespeople, one row per e-mail address.
SELECT person_id AS salesperson_id, first_name, last_name, job_title, unnest(emails) AS email
FROM people WHERE person_type = 'SP' AND job_title IS NOT NULL
