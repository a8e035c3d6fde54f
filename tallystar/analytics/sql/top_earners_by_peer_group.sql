SELECT response_id, country, dev_type, salary, rank() OVER (alike ORDER BY salary DESC) AS compensation_rank,
       count(*) OVER alike AS peers
FROM ({{salaried_facts}}) WHERE dev_type IS NOT NULL
WINDOW alike AS (PARTITION BY country, dev_type)
QUALIFY compensation_rank <= 3
