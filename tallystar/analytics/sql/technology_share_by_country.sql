WITH uses AS (
    SELECT response_id, country, technology
    FROM ({{technology_users}}) JOIN fact_responses USING (response_id) JOIN dim_country USING (country_id)
), sizes AS (SELECT country, count(DISTINCT response_id) AS listers FROM uses GROUP BY country),
counts AS (SELECT country, technology, count(*) AS users FROM uses GROUP BY ALL)
SELECT country, technology, users, users / listers AS share,
       share / (sum(users) OVER (PARTITION BY technology) / (SELECT sum(listers) FROM sizes)) AS specialization
FROM counts JOIN sizes USING (country)
