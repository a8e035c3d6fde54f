WITH cleaned AS ({{legacy_cleaned}}), runs AS ({{runs_of_cleaned}}), names AS ({{names_of_cleaned}}),
loaded AS (FROM cleaned JOIN runs USING (run_no) WHERE status = 'loaded' AND NOT skipped)
SELECT run_no AS batch_no, status, rows_read, rows_skipped,
       (SELECT count(*) FROM names WHERE dimension_name = 'country' AND first_run <= run_no) AS countries,
       (SELECT count(*) FROM names WHERE dimension_name = 'employment' AND first_run <= run_no) AS employments,
       (SELECT count(*) FROM names WHERE dimension_name = 'developer_type' AND first_run <= run_no)
           AS developer_types,
       (SELECT count(DISTINCT response_id) FROM loaded WHERE loaded.run_no <= runs.run_no) AS facts
FROM runs
