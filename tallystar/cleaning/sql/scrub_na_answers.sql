SELECT response_id, country_id,
       if(employment_type = 'NA', NULL, employment_id) AS employment_id,
       if(developer_type = 'NA', NULL, dev_type_id) AS dev_type_id,
       converted_comp_yearly, years_of_experience,
       nullif(COLUMNS('^(language_.*|age|remote_work|ed_level|main_branch)$'), 'NA') AS "\0"
FROM ({{named_facts}})
WHERE country IS DISTINCT FROM 'NA'
