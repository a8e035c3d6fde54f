WITH delivered AS (
    SELECT {{response_columns}} FROM ({{current_cleaned}}) WHERE NOT (skipped OR long_name OR oversized)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY response_id)
)
FROM delivered
UNION ALL
SELECT {{response_columns}} FROM ({{named_facts}}) ANTI JOIN delivered USING (response_id)
