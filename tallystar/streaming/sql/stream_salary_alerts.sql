WITH bounds AS (
    SELECT country, s[(n + 99) // 100] AS low_bound, s[(99 * n + 99) // 100] AS high_bound
    FROM ({{country_salaries}}) WHERE n >= 30
)
SELECT row_no, response_id, country, converted_comp_yearly AS salary, low_bound, high_bound,
       if(salary < low_bound, 'low', 'high') AS side
FROM ({{current_cleaned}}) JOIN bounds USING (country)
WHERE accepted AND salary NOT BETWEEN low_bound AND high_bound
