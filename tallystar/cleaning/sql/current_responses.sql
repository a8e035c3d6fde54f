SELECT {{response_columns}} FROM ({{current_cleaned}}) WHERE accepted
QUALIFY row_no = max(row_no) OVER (PARTITION BY response_id)
