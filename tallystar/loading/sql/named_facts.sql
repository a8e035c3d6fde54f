SELECT f.*, country, employment_type, developer_type
FROM fact_responses f
LEFT JOIN dim_country USING (country_id)
LEFT JOIN dim_employment USING (employment_id)
LEFT JOIN dim_developer_type USING (dev_type_id)
