WITH mentions AS (
    SELECT side, country, trim(unnest(string_split(language_worked_with, ';')), ' ') AS technology
    FROM ({{responses_before_and_after}}) WHERE country IS NOT NULL
), ranked AS (
    SELECT side, country, technology, count(*) AS n,
           row_number() OVER (PARTITION BY side, country ORDER BY count(*) DESC, technology) AS place
    FROM mentions WHERE technology <> ''
    GROUP BY side, country, technology
)
SELECT country, technology,
       coalesce(max(n) FILTER (side = 'before'), 0) AS count_before,
       max(place) FILTER (side = 'before') AS rank_before,
       coalesce(max(n) FILTER (side = 'after'), 0) AS count_after,
       max(place) FILTER (side = 'after') AS rank_after
FROM ranked
GROUP BY country, technology
HAVING min(place) <= 5
