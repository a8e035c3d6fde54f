WITH cleaned AS ({{current_cleaned}}), runs AS ({{runs_of_cleaned}}), stored AS ({{stored_members}}),
new_names AS (FROM ({{names_of_cleaned}}) ANTI JOIN stored USING (dimension_name, member_name)),
writes AS (
    SELECT response_id, run_no, arg_max_null(converted_comp_yearly, row_no) AS salary
    FROM cleaned JOIN runs USING (run_no) WHERE status = 'loaded' AND NOT skipped GROUP BY ALL
    UNION ALL
    SELECT response_id, NULL, converted_comp_yearly FROM fact_responses
), lives AS (
    SELECT run_no AS written_by, lead(run_no) OVER id AS replaced_by, row_number() OVER id = 1 AS is_new, salary
    FROM writes WINDOW id AS (PARTITION BY response_id ORDER BY run_no NULLS FIRST)
)
SELECT run_no AS batch_no, rows_read, rows_skipped,
       count(*) FILTER (written_by = run_no AND is_new) AS ids_inserted,
       count(*) FILTER (written_by = run_no AND NOT is_new) AS ids_updated,
       (SELECT count(*) FROM stored) + (SELECT count(*) FROM new_names WHERE first_run <= run_no) AS members,
       count(is_new) AS facts, coalesce(sum(salary), 0) AS salary_total
FROM runs LEFT JOIN lives ON coalesce(written_by <= run_no, true) AND coalesce(replaced_by > run_no, true)
GROUP BY run_no, rows_read, rows_skipped
