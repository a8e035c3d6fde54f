WITH grouped AS (
    SELECT *, sum(cents) OVER peers AS total, count(*) OVER peers AS n
    FROM ({{salaried_facts}}) WHERE dev_type IS NOT NULL
    WINDOW peers AS (PARTITION BY country, dev_type)
)
SELECT response_id, country, dev_type, salary, {{mean_of_total_and_n}} AS average_peer_salary,
       (sign(gap) * ((2 * abs(gap) + n) // (2 * n))::BIGINT * 0.01)::DECIMAL(17, 2)
           AS difference_from_peer_average
FROM (SELECT *, cents::HUGEINT * n - total AS gap FROM grouped)
