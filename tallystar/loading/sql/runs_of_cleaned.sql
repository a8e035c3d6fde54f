-- The fate of each run in an enclosing "cleaned".
SELECT run_no,
       CASE WHEN bool_or(long_name) THEN 'dimensions_failed' WHEN bool_or(oversized) THEN 'facts_failed'
            ELSE 'loaded' END AS status,
       count(*) AS rows_read, count(*) FILTER (skipped) AS rows_skipped
FROM cleaned
GROUP BY run_no
