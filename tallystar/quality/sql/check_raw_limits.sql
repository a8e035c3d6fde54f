WITH offending AS (
    SELECT row_no, batch_no,
           if(length(c.country) > 255, r.country, NULL) AS country,
           if(length(employment_type) > 255, employment, NULL) AS employment,
           if(length(developer_type) > 255, dev_type_name, NULL) AS dev_type_name,
           if(c.response_id IS NULL, r.response_id, NULL) AS response_id,
           if(salary_is_number AND converted_comp_yearly IS NULL, converted_comp, NULL) AS converted_comp,
           if(years_is_number AND years_of_experience IS NULL, years_code_pro, NULL) AS years_code_pro,
           if(length(c.age) > 100, r.age, NULL) AS age,
           if(length(c.ed_level) > 255, r.ed_level, NULL) AS ed_level,
           if(length(c.main_branch) > 255, r.main_branch, NULL) AS main_branch,
           skipped
    FROM ({{legacy_cleaned}}) c JOIN survey_legacy_rows r USING (row_no)
)
SELECT row_no, column_name, batch_no,
       if(column_name IN ('country', 'employment', 'dev_type_name'), 'dimensions', 'facts') AS stage, raw_value
FROM offending UNPIVOT (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, batch_no, skipped))))
WHERE stage = 'dimensions' OR NOT skipped
