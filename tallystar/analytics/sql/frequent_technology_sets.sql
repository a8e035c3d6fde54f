-- Each step extends the frequent sets by a later technology of the same respondents.
WITH RECURSIVE uses AS ({{technology_users}}),
listers AS (SELECT count(DISTINCT response_id) AS n FROM uses),
holders(response_id, technologies, newest, set_size) AS (
    SELECT response_id, technology, technology, 1 FROM uses
    QUALIFY count(*) OVER (PARTITION BY technology) >= (SELECT greatest(n / 100, 5) FROM listers)
    UNION ALL
    SELECT response_id, technologies || ';' || technology, technology, set_size + 1
    FROM holders JOIN uses USING (response_id) WHERE technology > newest
    QUALIFY count(*) OVER (PARTITION BY technologies, technology) >= (SELECT greatest(n / 100, 5) FROM listers)
)
SELECT technologies, set_size, count(*) AS respondents, count(*) / (SELECT n FROM listers) AS support
FROM holders
GROUP BY technologies, set_size
