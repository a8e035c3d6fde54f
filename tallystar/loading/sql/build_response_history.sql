WITH states AS (
    SELECT NULL::INT AS from_batch, {{response_columns}} FROM ({{named_facts}})
    UNION ALL (
        SELECT batch_no, {{response_columns}}
        FROM ({{current_cleaned}}) JOIN (SELECT DISTINCT row_no, batch_no FROM survey_rows) USING (row_no)
        WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY response_id, batch_no ORDER BY row_no DESC) = 1
    )
), versions AS (
    FROM states
    QUALIFY ({{response_columns}}) IS DISTINCT FROM
        lag(({{response_columns}})) OVER (PARTITION BY response_id ORDER BY from_batch NULLS FIRST)
)
SELECT *, (row_number() OVER in_order)::INT AS version_no, lead(from_batch) OVER in_order AS to_batch
FROM versions
WINDOW in_order AS (PARTITION BY response_id ORDER BY from_batch NULLS FIRST)
