SELECT country, count(*) AS n, sum(cents) AS total, list(salary ORDER BY salary) AS s
FROM ({{salaried_facts}})
GROUP BY country
