WITH cleaned AS ({{files_cleaned}})
SELECT {{response_columns}}
FROM cleaned JOIN ({{runs_of_cleaned}}) USING (run_no)
WHERE status = 'loaded' AND NOT skipped
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY run_no DESC, row_no DESC) = 1
