WITH bands AS (
    SELECT country, list_max([b FOR b IN [0, 2, 5, 10, 20, 30] IF b <= years_of_experience]) AS band_start,
           count(*) AS respondents, list(salary ORDER BY salary)[(count(*) + 1) // 2] AS median
    FROM ({{salaried_facts}}) WHERE years_of_experience >= 0
    GROUP BY country, band_start
)
SELECT *, (median - lag(median) OVER (PARTITION BY country ORDER BY band_start))::DECIMAL(17, 2) AS step_up
FROM bands
