SELECT 'current' AS edition, * FROM ({{current_responses}})
UNION ALL
SELECT 'legacy', {{response_columns}} FROM ({{legacy_cleaned}}) WHERE accepted
QUALIFY row_no = max(row_no) OVER (PARTITION BY response_id)
