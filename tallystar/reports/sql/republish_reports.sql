WITH loaded_members AS ({{extend_dimensions}}), loaded_facts AS ({{load_star_incremental}}), publications AS (
    SELECT 1 AS publication, * FROM ({{report_totals}})
    UNION ALL
    SELECT 2, * FROM (
        WITH dim_country(country_id, country) AS (
            SELECT member_id, member_name FROM loaded_members WHERE dimension_name = 'country'
        ), dim_developer_type(dev_type_id, developer_type) AS (
            SELECT member_id, member_name FROM loaded_members WHERE dimension_name = 'developer_type'
        ), fact_responses AS (FROM loaded_facts)
        FROM ({{report_totals}})
    )
)
SELECT publication, report, format('output/query_{}_results.csv', number) AS result_path,
       format('explain_analyze/query_{}_plan.txt', number) AS plan_path, row_count, control_total
FROM publications
