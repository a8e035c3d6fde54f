SELECT row_no, country_id, employment_id, dev_type_id,
       CASE WHEN country IS NULL THEN 'missing_country' WHEN country_id IS NULL THEN 'unknown_country'
            ELSE 'resolved' END AS outcome
FROM ({{current_cleaned}})
LEFT JOIN dim_country USING (country)
LEFT JOIN dim_employment USING (employment_type)
LEFT JOIN dim_developer_type USING (developer_type)
