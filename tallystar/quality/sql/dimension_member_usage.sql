WITH uses AS (
    FROM (SELECT response_id, converted_comp_yearly, country_id AS country, employment_id AS employment,
                 dev_type_id AS developer_type FROM fact_responses)
    UNPIVOT (member_id FOR dimension_name IN (country, employment, developer_type))
)
SELECT dimension_name, member_id, member_name, count(response_id) AS responses,
       count(converted_comp_yearly) AS salaries
FROM ({{stored_members}}) LEFT JOIN uses USING (dimension_name, member_id)
GROUP BY ALL
