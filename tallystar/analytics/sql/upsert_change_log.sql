WITH delivered AS (
    FROM (SELECT response_id, COLUMNS(* EXCLUDE response_id)::VARCHAR FROM ({{current_responses}}))
    UNPIVOT INCLUDE NULLS (new_text FOR name IN (COLUMNS(* EXCLUDE response_id)))
), stored AS (
    SELECT *, true AS known
    FROM (SELECT response_id, COLUMNS(* EXCLUDE response_id)::VARCHAR FROM ({{named_facts}}))
    UNPIVOT INCLUDE NULLS (old_text FOR name IN (COLUMNS(* EXCLUDE response_id)))
), compared AS (
    SELECT *, known AND new_text IS DISTINCT FROM old_text AS changed,
           list_position(['country', 'employment_type', 'developer_type', 'converted_comp_yearly',
                          'years_of_experience', 'language_worked_with', 'language_want_to_work_with', 'age',
                          'remote_work', 'ed_level', 'main_branch'], name) AS place
    FROM delivered LEFT JOIN stored USING (response_id, name)
)
SELECT response_id,
       CASE WHEN count(known) = 0 THEN 'insert' WHEN bool_or(changed) THEN 'update' ELSE 'unchanged' END
           AS action,
       coalesce(string_agg(name, ';' ORDER BY place) FILTER (changed), '') AS changed_columns,
       count(*) FILTER (changed AND new_text IS NULL)::INT AS cleared_values
FROM compared
GROUP BY response_id
