WITH totals AS (
    SELECT side, country, developer_type AS dev_type, count(*) AS n,
           sum((converted_comp_yearly * 100)::BIGINT) AS total
    FROM ({{responses_before_and_after}})
    WHERE country IS NOT NULL AND developer_type IS NOT NULL AND converted_comp_yearly IS NOT NULL
    GROUP BY ALL
)
SELECT country, dev_type,
       coalesce(max(n) FILTER (side = 'before'), 0) AS respondents_before,
       max({{mean_of_total_and_n}}) FILTER (side = 'before') AS average_before,
       coalesce(max(n) FILTER (side = 'after'), 0) AS respondents_after,
       max({{mean_of_total_and_n}}) FILTER (side = 'after') AS average_after
FROM totals
GROUP BY country, dev_type
