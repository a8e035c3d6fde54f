SELECT *, row_number() OVER (PARTITION BY country ORDER BY usage_count DESC, technology) AS technology_rank
FROM ({{usage_by_country}})
QUALIFY technology_rank <= 5
