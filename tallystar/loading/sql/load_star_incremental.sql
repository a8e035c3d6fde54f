WITH members AS ({{extend_dimensions}}), delivered AS ({{keyed_export}})
FROM delivered
UNION ALL
FROM fact_responses ANTI JOIN delivered USING (response_id)
