WITH placed AS (
    SELECT response_id, country, salary, rank() OVER (PARTITION BY country ORDER BY salary) - 1 AS below,
           greatest(count(*) OVER (PARTITION BY country) - 1, 1) AS rest
    FROM ({{salaried_facts}})
)
SELECT response_id, country, salary, ((20000 * below + rest) // (2 * rest) * 0.01)::DECIMAL(5, 2) AS percentile
FROM placed
