WITH cleaned AS ({{current_cleaned}}), stored AS ({{stored_members}})
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension_name, member_name,
       (SELECT coalesce(max(member_id), 0) FROM stored s WHERE s.dimension_name = n.dimension_name)
           + row_number() OVER (PARTITION BY dimension_name ORDER BY member_name),
       true
FROM ({{names_of_cleaned}}) n ANTI JOIN stored USING (dimension_name, member_name)
