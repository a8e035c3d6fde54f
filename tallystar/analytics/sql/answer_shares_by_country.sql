WITH answers AS (
    SELECT country, attribute, answer, count(*) AS respondents,
           sum(count(*)) OVER (PARTITION BY country, attribute)::BIGINT AS everybody
    FROM (FROM ({{named_facts}}) WHERE country IS NOT NULL)
    UNPIVOT INCLUDE NULLS (
        answer FOR attribute IN (employment_type, developer_type, age, remote_work, ed_level, main_branch))
    GROUP BY country, attribute, answer
)
SELECT * EXCLUDE everybody,
       ((20000 * respondents + everybody) // (2 * everybody) * 0.01)::DECIMAL(5, 2) AS share_percent
FROM answers
