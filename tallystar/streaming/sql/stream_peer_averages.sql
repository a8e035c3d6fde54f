WITH totals AS (
    SELECT country, developer_type AS dev_type, count(*) AS n,
           sum((converted_comp_yearly * 100)::BIGINT) AS total
    FROM ({{current_responses}})
    WHERE developer_type IS NOT NULL AND converted_comp_yearly IS NOT NULL
    GROUP BY ALL
)
SELECT country, dev_type, n AS respondents, {{mean_of_total_and_n}} AS average_peer_salary FROM totals
