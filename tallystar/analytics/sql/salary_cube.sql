WITH cells AS (
    SELECT grouping(country, dev_type, remote_work)::INT AS total_level, country, dev_type, remote_work,
           count(*) AS responses, count(converted_comp_yearly) AS n,
           sum((converted_comp_yearly * 100)::BIGINT) AS total
    FROM (SELECT *, developer_type AS dev_type FROM ({{named_facts}}) WHERE country IS NOT NULL)
    GROUP BY CUBE (country, dev_type, remote_work)
)
SELECT * EXCLUDE (n, total), n AS salaries, {{mean_of_total_and_n}} AS average_salary
FROM cells WHERE responses > 0
