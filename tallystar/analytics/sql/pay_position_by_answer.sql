WITH answers AS (
    SELECT attribute, answer, count(*) AS n, sum((percentile * 100)::BIGINT) AS total
    FROM (SELECT f.*, percentile
          FROM ({{named_facts}}) f JOIN ({{salary_percentile_by_country}}) USING (response_id))
    UNPIVOT INCLUDE NULLS (answer FOR attribute IN (employment_type, age, remote_work, ed_level, main_branch))
    GROUP BY ALL
)
SELECT attribute, answer, n AS respondents, ({{mean_of_total_and_n}})::DECIMAL(5, 2) AS average_percentile
FROM answers
