SELECT row_no, batch_no AS run_no, response_id, country, employment, dev_type, converted_comp_yearly,
       years_code, language_have_worked_with AS language_worked_with, language_want_to_work_with,
       age, remote_work, ed_level, main_branch
FROM survey_rows
