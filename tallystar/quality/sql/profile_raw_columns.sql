WITH cells AS (
    SELECT batch_no, column_name, delivered, regexp_replace(delivered, {{padding}}, '', 'g') AS clean
    FROM survey_rows
    UNPIVOT INCLUDE NULLS (delivered FOR column_name IN (COLUMNS(* EXCLUDE (row_no, batch_no, submitted_at))))
)
SELECT batch_no, column_name, count(*) AS row_count, count(*) FILTER (delivered IS NULL) AS null_values,
       count(*) FILTER (clean = '') AS blank_values, count(*) FILTER (clean = 'NA') AS na_values,
       count(*) FILTER (clean NOT IN ('', delivered)) AS padded_values,
       count(DISTINCT nullif(clean, '')) AS distinct_values, coalesce(max(length(clean)), 0) AS max_length
FROM cells
GROUP BY batch_no, column_name
