SELECT response_id, count(*) AS deliveries, count(DISTINCT ({{response_columns}})) AS versions,
       min(row_no) AS first_row_no, max(row_no) AS winning_row_no,
       coalesce(max(row_no) FILTER (converted_comp_yearly IS NOT NULL) < max(row_no), false) AS salary_lost
FROM ({{current_cleaned}})
WHERE accepted
GROUP BY response_id
HAVING count(*) > 1
