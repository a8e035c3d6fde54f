SELECT years_text, years_of_experience,
       CASE WHEN years_text IS NULL THEN 'missing' WHEN years_phrase IS NOT NULL THEN 'phrase'
            WHEN NOT years_is_number THEN 'invalid' WHEN years_of_experience IS NULL THEN 'too_large'
            ELSE 'parsed' END AS outcome,
       count(*) AS row_count
FROM (({{current_cleaned}}) UNION ALL ({{legacy_cleaned}}))
GROUP BY ALL
