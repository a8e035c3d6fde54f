WITH raw AS (
    SELECT record_no AS row_no, file_no AS run_no, * EXCLUDE (file_no, record_no) FROM ({{read_csv_records}})
)
FROM ({{cleaned_raw}})
