SELECT row_no, batch_no AS run_no, response_id, country, employment, dev_type_name AS dev_type,
       converted_comp AS converted_comp_yearly, years_code_pro AS years_code, language_worked_with,
       language_want_to_work_with, age, NULL::VARCHAR AS remote_work, ed_level, main_branch
FROM survey_legacy_rows
