SELECT response_id, country, years_of_experience, salary,
       rank() OVER (PARTITION BY years_of_experience ORDER BY salary DESC) AS compensation_rank
FROM ({{salaried_facts}})
WHERE years_of_experience IS NOT NULL
