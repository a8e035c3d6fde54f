SELECT salary_text, converted_comp_yearly AS salary,
       CASE WHEN salary_text IS NULL THEN 'missing' WHEN NOT salary_is_number THEN 'invalid'
            WHEN converted_comp_yearly IS NULL THEN 'too_large' ELSE 'parsed' END AS outcome,
       count(*) AS row_count
FROM (({{current_cleaned}}) UNION ALL ({{legacy_cleaned}}))
GROUP BY ALL
