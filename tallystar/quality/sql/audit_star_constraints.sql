WITH members AS (
    SELECT *, count(member_id) OVER (PARTITION BY dimension_name, member_id) AS id_rows,
           count(member_name) OVER (PARTITION BY dimension_name, member_name) AS name_rows, true AS present
    FROM ({{stored_members}})
), dimensions(dimension_name, id_column, name_column) AS (VALUES
    ('country', 'country_id', 'country'),
    ('employment', 'employment_id', 'employment_type'),
    ('developer_type', 'dev_type_id', 'developer_type')
), findings(table_name, finding) AS (
    SELECT 'dim_' || dimension_name, unnest([
        (id_column, 'not_null', count(present) FILTER (member_id IS NULL)),
        (id_column, 'unique', count(*) FILTER (id_rows > 1)),
        (name_column, 'not_null', count(present) FILTER (member_name IS NULL)),
        (name_column, 'unique', count(*) FILTER (name_rows > 1)),
        (name_column, 'max_length', count(*) FILTER (length(member_name) > 255))])
    FROM dimensions LEFT JOIN members USING (dimension_name)
    GROUP BY dimension_name, id_column, name_column
    UNION ALL
    SELECT 'fact_responses', unnest([
        ('response_id', 'not_null', count(*) FILTER (response_id IS NULL)),
        ('response_id', 'unique', count(*) FILTER (id_rows > 1)),
        ('country_id', 'not_null', count(*) FILTER (country_id IS NULL)),
        ('country_id', 'foreign_key',
            count(country_id) FILTER (country_id NOT IN (SELECT country_id FROM dim_country))),
        ('employment_id', 'foreign_key',
            count(employment_id) FILTER (employment_id NOT IN (SELECT employment_id FROM dim_employment))),
        ('dev_type_id', 'foreign_key',
            count(dev_type_id) FILTER (dev_type_id NOT IN (SELECT dev_type_id FROM dim_developer_type))),
        ('converted_comp_yearly', 'range', count(*) FILTER (abs(converted_comp_yearly) >= 10000000000000)),
        ('years_of_experience', 'range', count(*) FILTER (abs(years_of_experience) >= 100000000)),
        ('age', 'max_length', count(*) FILTER (length(age) > 100)),
        ('remote_work', 'max_length', count(*) FILTER (length(remote_work) > 255)),
        ('ed_level', 'max_length', count(*) FILTER (length(ed_level) > 255)),
        ('main_branch', 'max_length', count(*) FILTER (length(main_branch) > 255))])
    FROM (SELECT *, count(response_id) OVER (PARTITION BY response_id) AS id_rows FROM fact_responses)
)
SELECT table_name, finding[1] AS column_name, finding[2] AS rule_name, finding[3] AS violations,
       finding[3] = 0 AS passed
FROM findings
