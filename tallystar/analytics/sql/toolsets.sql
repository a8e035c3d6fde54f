SELECT response_id, list(technology ORDER BY technology) AS items, array_to_string(items, ';') AS toolset
FROM ({{technology_users}})
GROUP BY response_id
