WITH placed AS (
    SELECT response_id, country, converted_comp_yearly AS salary, coalesce(n, 0) AS stored_salaries,
           len([x FOR x IN s IF x < converted_comp_yearly]) AS below, n
    FROM ({{current_responses}}) LEFT JOIN ({{country_salaries}}) USING (country)
    WHERE converted_comp_yearly IS NOT NULL
)
SELECT * EXCLUDE (below, n), ((20000 * below + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS percentile FROM placed
