WITH figures(report, rows_in, group_count, rows_out) AS (
    SELECT 'salary_percentile_by_country', count(*), count(DISTINCT country), count(*)
    FROM ({{salary_percentile_by_country}})
    UNION ALL
    SELECT 'top_technologies_by_country', coalesce(sum(usage_count), 0)::BIGINT, count(*),
           (SELECT count(*) FROM ({{top_technologies_by_country}}))
    FROM ({{usage_by_country}})
    UNION ALL
    SELECT 'compensation_rank_by_experience', count(*), count(DISTINCT years_of_experience), count(*)
    FROM ({{compensation_rank_by_experience}})
    UNION ALL
    SELECT 'desired_technologies_of_python_users', count(*), count(DISTINCT technology),
           (SELECT count(*) FROM ({{desired_technologies_of_python_users}}))
    FROM ({{wanted_mentions}})
    WHERE response_id IN (SELECT response_id FROM ({{used_mentions}}) WHERE technology = 'Python')
    UNION ALL
    SELECT 'salary_versus_peer_average', count(*), count(DISTINCT (country, dev_type)), count(*)
    FROM ({{salary_versus_peer_average}})
)
FROM figures
