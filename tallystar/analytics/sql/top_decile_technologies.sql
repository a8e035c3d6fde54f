WITH counts AS (
    SELECT country, technology, count(*) FILTER (percentile >= 90) AS top_users,
           count(*) FILTER (percentile < 90) AS other_users
    FROM ({{salary_percentile_by_country}}) JOIN ({{technology_users}}) USING (response_id)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY country ORDER BY top_users DESC, technology) AS technology_rank
FROM counts WHERE top_users > 0
QUALIFY technology_rank <= 5
