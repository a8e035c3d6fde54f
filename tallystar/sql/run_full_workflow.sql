-- The four tables defined here hide the given star, so that the reports read the one that was just built.
WITH kept AS (FROM ({{build_dimensions}}) WHERE NOT EXISTS (FROM ({{current_cleaned}}) WHERE long_name)),
dim_country(country_id, country) AS (SELECT member_id, member_name FROM kept WHERE dimension_name = 'country'),
dim_employment(employment_id, employment_type) AS (
    SELECT member_id, member_name FROM kept WHERE dimension_name = 'employment'
),
dim_developer_type(dev_type_id, developer_type) AS (
    SELECT member_id, member_name FROM kept WHERE dimension_name = 'developer_type'
),
fact_responses AS ({{load_star_initial}}),
totals(deliverable, kind, row_count, total) AS (
    SELECT 'dim_country', 'table', count(*), sum(country_id::DECIMAL(30, 2)) FROM dim_country
    UNION ALL SELECT 'dim_employment', 'table', count(*), sum(employment_id::DECIMAL(30, 2)) FROM dim_employment
    UNION ALL SELECT 'dim_developer_type', 'table', count(*), sum(dev_type_id::DECIMAL(30, 2))
        FROM dim_developer_type
    UNION ALL SELECT 'fact_responses', 'table', count(*), sum(response_id::DECIMAL(30, 2)) FROM fact_responses
    UNION ALL SELECT report, 'report', row_count, control_total FROM ({{report_totals}})
)
SELECT deliverable, kind, row_count, coalesce(total, 0) AS control_total FROM totals
