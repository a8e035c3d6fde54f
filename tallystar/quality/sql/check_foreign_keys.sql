SELECT batch_no, column_name, missing_id, count(*) AS row_count, min(response_id) AS first_response_id
FROM fact_staged UNPIVOT (missing_id FOR column_name IN (country_id, employment_id, dev_type_id))
WHERE CASE column_name
    WHEN 'country_id' THEN missing_id NOT IN (SELECT country_id FROM dim_country)
    WHEN 'employment_id' THEN missing_id NOT IN (SELECT employment_id FROM dim_employment)
    ELSE missing_id NOT IN (SELECT dev_type_id FROM dim_developer_type) END
GROUP BY ALL
