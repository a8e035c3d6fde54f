-- The dimension names of an enclosing "cleaned", and the first run without an overlong name to bring each.
SELECT dimension_name, member_name,
       min(run_no) FILTER (run_no NOT IN (SELECT run_no FROM cleaned WHERE long_name)) AS first_run
FROM (SELECT run_no, country, employment_type AS employment, developer_type FROM cleaned)
UNPIVOT (member_name FOR dimension_name IN (country, employment, developer_type))
GROUP BY ALL
