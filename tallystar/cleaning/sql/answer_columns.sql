converted_comp_yearly, years_of_experience, language_worked_with, language_want_to_work_with,
age, remote_work, ed_level, main_branch
