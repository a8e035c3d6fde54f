WITH marked AS (
    SELECT run_no, accepted, row_no = max(row_no) OVER (PARTITION BY response_id, accepted) AS is_last
    FROM ({{current_cleaned}})
)
SELECT run_no AS batch_no, count(*) AS rows_read, count(*) FILTER (NOT accepted) AS rows_rejected,
       count(*) FILTER (accepted AND NOT is_last) AS rows_superseded,
       count(*) FILTER (accepted AND is_last) AS rows_current
FROM marked
GROUP BY run_no
