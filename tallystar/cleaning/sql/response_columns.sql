response_id, country, employment_type, developer_type, {{answer_columns}}
