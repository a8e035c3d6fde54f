WITH mentions AS (
    SELECT country, trim(unnest(string_split(language_worked_with, ';')), ' ') AS technology
    FROM ({{current_responses}})
)
SELECT country, technology, count(*) AS usage_count,
       row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, technology) AS technology_rank
FROM mentions WHERE technology <> ''
GROUP BY country, technology
QUALIFY technology_rank <= 5
