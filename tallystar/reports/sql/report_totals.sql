-- The rows and the control total of each of the five reports of the enclosing star.
SELECT number, report, row_count, coalesce(total, 0) AS control_total
FROM (
    SELECT 1, 'salary_percentile_by_country', count(*), sum(percentile) FROM ({{salary_percentile_by_country}})
    UNION ALL SELECT 2, 'top_technologies_by_country', count(*), sum(usage_count::DECIMAL(30, 2))
        FROM ({{top_technologies_by_country}})
    UNION ALL SELECT 3, 'compensation_rank_by_experience', count(*), sum(compensation_rank::DECIMAL(30, 2))
        FROM ({{compensation_rank_by_experience}})
    UNION ALL SELECT 4, 'desired_technologies_of_python_users', count(*), sum(desired_count::DECIMAL(30, 2))
        FROM ({{desired_technologies_of_python_users}})
    UNION ALL SELECT 5, 'salary_versus_peer_average', count(*), sum(average_peer_salary)
        FROM ({{salary_versus_peer_average}})
) totals(number, report, row_count, total)
