WITH cleaned AS ({{current_cleaned}})
SELECT dimension_name, member_name,
       row_number() OVER (PARTITION BY dimension_name ORDER BY member_name) AS member_id
FROM ({{names_of_cleaned}})
