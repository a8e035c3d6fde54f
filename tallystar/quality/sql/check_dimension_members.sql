WITH flags AS (
    SELECT dimension_name, member_id IS NULL AS id_not_null, member_name IS NULL AS name_not_null,
           count(member_id) OVER (PARTITION BY dimension_name, member_id) > 1 AS id_unique,
           count(member_name) OVER (PARTITION BY dimension_name, member_name) > 1 AS name_unique,
           length(member_name) > 255 AS name_length
    FROM dim_staged
)
SELECT dimension_name, rule_name, count(*) FILTER (broken) AS violations, violations = 0 AS passed
FROM flags UNPIVOT INCLUDE NULLS (broken FOR rule_name IN (COLUMNS(* EXCLUDE dimension_name)))
GROUP BY dimension_name, rule_name
