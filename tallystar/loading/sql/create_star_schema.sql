WITH declared(table_name, column_name, ordinal, data_type, required, max_length, refers_to) AS (VALUES
    ('dim_country', 'country_id', 1, 'bigint', true, NULL, NULL),
    ('dim_country', 'country', 2, 'string', true, 255, NULL),
    ('dim_employment', 'employment_id', 1, 'bigint', true, NULL, NULL),
    ('dim_employment', 'employment_type', 2, 'string', true, 255, NULL),
    ('dim_developer_type', 'dev_type_id', 1, 'bigint', true, NULL, NULL),
    ('dim_developer_type', 'developer_type', 2, 'string', true, 255, NULL),
    ('fact_responses', 'response_id', 1, 'bigint', true, NULL, NULL),
    ('fact_responses', 'country_id', 2, 'bigint', true, NULL, 'dim_country'),
    ('fact_responses', 'employment_id', 3, 'bigint', false, NULL, 'dim_employment'),
    ('fact_responses', 'dev_type_id', 4, 'bigint', false, NULL, 'dim_developer_type'),
    ('fact_responses', 'converted_comp_yearly', 5, 'decimal(15,2)', false, NULL, NULL),
    ('fact_responses', 'years_of_experience', 6, 'decimal(10,2)', false, NULL, NULL),
    ('fact_responses', 'language_worked_with', 7, 'string', false, NULL, NULL),
    ('fact_responses', 'language_want_to_work_with', 8, 'string', false, NULL, NULL),
    ('fact_responses', 'age', 9, 'string', false, 100, NULL),
    ('fact_responses', 'remote_work', 10, 'string', false, 255, NULL),
    ('fact_responses', 'ed_level', 11, 'string', false, 255, NULL),
    ('fact_responses', 'main_branch', 12, 'string', false, 255, NULL)
), counts AS (
    SELECT 'dim_country' AS table_name, count(COLUMNS(*)) FROM dim_country
    UNION ALL BY NAME SELECT 'dim_employment' AS table_name, count(COLUMNS(*)) FROM dim_employment
    UNION ALL BY NAME SELECT 'dim_developer_type' AS table_name, count(COLUMNS(*)) FROM dim_developer_type
    UNION ALL BY NAME SELECT 'fact_responses' AS table_name, count(COLUMNS(*)) FROM fact_responses
)
FROM declared
JOIN (FROM counts UNPIVOT (filled_rows FOR column_name IN (COLUMNS(* EXCLUDE table_name))))
USING (table_name, column_name)
