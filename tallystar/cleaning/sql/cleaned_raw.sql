-- The rows of an enclosing "raw" as typed responses, with what a load holds against them.
WITH stripped AS (
    SELECT row_no, run_no,
           nullif(regexp_replace(COLUMNS(* EXCLUDE (row_no, run_no)), {{padding}}, '', 'g'), '') AS "\0"
    FROM raw
), literals AS (
    SELECT *,
           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS notation,
           replace(nullif(regexp_extract(response_id, '^[+-]?\d+(_\d+)*$'), ''), '_', '') AS id_digits,
           replace(regexp_replace(translate(converted_comp_yearly, ',$', ''), {{padding}}, '', 'g'), '_', '')
               AS salary_digits,
           CASE WHEN lower(years_code) IN ('less than 1 year', '<1', '< 1') THEN '0.5'
                WHEN lower(years_code) IN ('more than 50 years', '>50', '> 50') THEN '50' END AS years_phrase,
           coalesce(years_phrase, replace(years_code, '_', '')) AS years_digits
    FROM stripped
), typed AS (
    SELECT *,
           coalesce(regexp_matches(salary_digits, notation), false) AS salary_is_number,
           coalesce(regexp_matches(years_digits, notation), false) AS years_is_number,
           TRY_CAST(id_digits AS BIGINT) AS id,
           CASE WHEN salary_is_number THEN TRY_CAST(salary_digits AS DECIMAL(15, 2)) END AS salary,
           CASE WHEN years_is_number THEN TRY_CAST(years_digits AS DECIMAL(10, 2)) END AS years
    FROM literals
), fitting AS (
    SELECT * REPLACE (CASE WHEN abs(salary) < 10000000000000 THEN salary END AS salary,
                      CASE WHEN abs(years) < 100000000 THEN years END AS years)
    FROM typed
)
SELECT row_no, run_no, id AS response_id, country, employment AS employment_type, dev_type AS developer_type,
       salary AS converted_comp_yearly, years AS years_of_experience, language_worked_with,
       language_want_to_work_with, age, remote_work, ed_level, main_branch,
       f.response_id AS id_text, f.converted_comp_yearly AS salary_text, years_code AS years_text,
       salary_is_number, years_is_number, years_phrase,
       id_digits IS NULL OR country IS NULL AS skipped,
       id IS NOT NULL AND country IS NOT NULL AS accepted,
       coalesce(greatest(length(country), length(employment), length(dev_type)) > 255, false) AS long_name,
       NOT skipped AND coalesce(
           id IS NULL OR (salary_is_number AND salary IS NULL) OR (years_is_number AND years IS NULL)
           OR length(age) > 100 OR greatest(length(remote_work), length(ed_level), length(main_branch)) > 255,
           false) AS oversized
FROM fitting f
