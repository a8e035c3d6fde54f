WITH metrics(metric, metric_value, threshold) AS (
    SELECT 'dim_country', count(*), 100::BIGINT FROM dim_country
    UNION ALL SELECT 'dim_employment', count(*), NULL FROM dim_employment
    UNION ALL SELECT 'dim_developer_type', count(*), NULL FROM dim_developer_type
    UNION ALL SELECT 'fact_responses', count(*), 50000 FROM fact_responses
    UNION ALL SELECT 'non_null_salaries', count(converted_comp_yearly), NULL FROM fact_responses
)
SELECT *, CASE WHEN metric_value > threshold THEN 'PASS' WHEN metric_value <= threshold THEN 'WARNING' END
              AS status
FROM metrics
