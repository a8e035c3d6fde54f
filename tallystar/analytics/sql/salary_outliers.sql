WITH salaried AS ({{salaried_facts}}), quartiles AS (
    SELECT country, dev_type, list(salary ORDER BY salary)[(count(*) + 3) // 4] AS q1,
           list(salary ORDER BY salary)[(3 * count(*) + 3) // 4] AS q3
    FROM salaried GROUP BY country, dev_type HAVING count(*) >= 5
)
SELECT response_id, country, dev_type, salary, q1, q3,
       CASE WHEN 2 * (q1 - salary) > 3 * (q3 - q1) THEN 'low'
            WHEN 2 * (salary - q3) > 3 * (q3 - q1) THEN 'high' END AS side
FROM salaried JOIN quartiles USING (country, dev_type)
WHERE side IS NOT NULL
