-- The current export's facts under the ids of an enclosing "members"; none if anything breaks a limit.
SELECT response_id, c.member_id AS country_id, e.member_id AS employment_id, d.member_id AS dev_type_id,
       {{answer_columns}}
FROM ({{current_responses}})
JOIN members c ON c.dimension_name = 'country' AND c.member_name = country
LEFT JOIN members e ON e.dimension_name = 'employment' AND e.member_name = employment_type
LEFT JOIN members d ON d.dimension_name = 'developer_type' AND d.member_name = developer_type
WHERE NOT EXISTS (FROM ({{current_cleaned}}) WHERE long_name OR oversized)
