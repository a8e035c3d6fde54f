SELECT row_no, {{response_columns}}, accepted FROM ({{current_cleaned}})
