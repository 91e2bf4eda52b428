-- Net income per full name, city and address, to two places.
SELECT coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') AS full_name, p.city, p.address,
       CAST(sum(i.net) AS DECIMAL(18,2)) AS total_net
FROM incomes i JOIN people p USING (person_id)
WHERE p.city IS NOT NULL
GROUP BY 1, 2, 3
