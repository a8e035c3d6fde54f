WITH cleaned AS ({{files_cleaned}})
SELECT file_no, coalesce(status, 'empty') AS status, coalesce(rows_read, 0) AS rows_read,
       coalesce(rows_skipped, 0) AS rows_skipped,
       (SELECT count(DISTINCT response_id) FROM cleaned c
        WHERE c.run_no = file_no AND NOT skipped AND runs.status = 'loaded') AS ids_loaded
FROM survey_files LEFT JOIN ({{runs_of_cleaned}}) runs ON run_no = file_no
