SELECT country, n AS respondents, s[1] AS lowest, s[(n + 3) // 4] AS q1, s[(n + 1) // 2] AS median,
       s[(3 * n + 3) // 4] AS q3, s[(9 * n + 9) // 10] AS p90, s[n] AS highest,
       {{mean_of_total_and_n}} AS average
FROM ({{country_salaries}})
