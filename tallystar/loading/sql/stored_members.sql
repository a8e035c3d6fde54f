SELECT 'country' AS dimension_name, country AS member_name, country_id AS member_id FROM dim_country
UNION ALL SELECT 'employment', employment_type, employment_id FROM dim_employment
UNION ALL SELECT 'developer_type', developer_type, dev_type_id FROM dim_developer_type
