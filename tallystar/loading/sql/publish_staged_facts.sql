WITH held_back AS (
    SELECT batch_no FROM ({{check_primary_keys}})
    UNION SELECT batch_no FROM ({{check_foreign_keys}})
    UNION SELECT batch_no FROM ({{check_column_constraints}}) WHERE NOT passed
), written AS (
    FROM fact_staged ANTI JOIN held_back USING (batch_no)
    UNION ALL
    SELECT *, NULL FROM fact_responses
)
SELECT * REPLACE (converted_comp_yearly::DECIMAL(15, 2) AS converted_comp_yearly,
                  years_of_experience::DECIMAL(10, 2) AS years_of_experience)
FROM written
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY batch_no DESC NULLS LAST) = 1
