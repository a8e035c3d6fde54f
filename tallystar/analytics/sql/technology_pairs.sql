WITH uses AS (SELECT *, count(*) OVER (PARTITION BY technology) AS users FROM ({{technology_users}}))
SELECT a.technology AS technology_a, b.technology AS technology_b, count(*) AS together,
       together * (SELECT count(DISTINCT response_id) FROM uses) / (a.users * b.users) AS lift,
       together / (a.users + b.users - together) AS jaccard
FROM uses a JOIN uses b ON a.response_id = b.response_id AND a.technology < b.technology
GROUP BY a.technology, b.technology, a.users, b.users
