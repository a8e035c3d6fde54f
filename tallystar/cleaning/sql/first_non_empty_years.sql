WITH first_choice AS ({{legacy_cleaned}}),
second_choice AS (
    WITH raw AS (
        SELECT l.* REPLACE (years_code_professional AS years_code)
        FROM ({{legacy_raw}}) l JOIN survey_legacy_rows USING (row_no)
    )
    FROM ({{cleaned_raw}})
)
SELECT row_no, coalesce(a.years_text, b.years_text) AS years_text,
       CASE WHEN a.years_text IS NOT NULL THEN 'years_code_pro'
            WHEN b.years_text IS NOT NULL THEN 'years_code_professional' END AS source_column,
       if(a.years_text IS NOT NULL, a.years_of_experience, b.years_of_experience) AS years_of_experience
FROM first_choice a JOIN second_choice b USING (row_no)
