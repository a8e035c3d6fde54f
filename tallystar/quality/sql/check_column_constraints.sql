WITH flags AS (
    SELECT batch_no, response_id IS NULL AS response_id, country_id IS NULL AS country_id,
           abs(converted_comp_yearly) >= 10000000000000 AS converted_comp_yearly,
           abs(years_of_experience) >= 100000000 AS years_of_experience, length(age) > 100 AS age,
           length(remote_work) > 255 AS remote_work, length(ed_level) > 255 AS ed_level,
           length(main_branch) > 255 AS main_branch
    FROM fact_staged
)
SELECT batch_no, column_name,
       CASE WHEN column_name IN ('response_id', 'country_id') THEN 'not_null'
            WHEN column_name IN ('converted_comp_yearly', 'years_of_experience') THEN 'range'
            ELSE 'max_length' END AS rule_name,
       count(*) AS rows_checked, count(*) FILTER (broken) AS violations, violations = 0 AS passed
FROM flags UNPIVOT INCLUDE NULLS (broken FOR column_name IN (COLUMNS(* EXCLUDE batch_no)))
GROUP BY batch_no, column_name
