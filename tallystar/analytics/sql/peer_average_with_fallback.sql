WITH pooled AS (
    SELECT response_id, salary,
           CASE WHEN count(dev_type_id) OVER narrow > 5 THEN 'country_dev_type'
                WHEN count(*) OVER wide > 5 THEN 'country' ELSE 'all' END AS peer_level,
           CASE peer_level WHEN 'country_dev_type' THEN count(*) OVER narrow
                WHEN 'country' THEN count(*) OVER wide ELSE count(*) OVER () END - 1 AS n,
           CASE peer_level WHEN 'country_dev_type' THEN sum(cents) OVER narrow
                WHEN 'country' THEN sum(cents) OVER wide ELSE sum(cents) OVER () END - cents AS total
    FROM ({{salaried_facts}})
    WINDOW narrow AS (PARTITION BY country, dev_type_id), wide AS (PARTITION BY country)
)
SELECT response_id, salary, peer_level, n AS peers, {{mean_of_total_and_n}} AS peer_average FROM pooled
