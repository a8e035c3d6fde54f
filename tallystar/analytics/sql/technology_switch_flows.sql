WITH bridge AS ({{technology_bridge}})
SELECT a.technology AS from_technology, b.technology AS to_technology, count(*) AS switchers,
       count(*) / sum(count(*)) OVER (PARTITION BY a.technology) AS flow_share
FROM bridge a JOIN bridge b USING (response_id)
WHERE a.wanted_mentions = 0 AND b.used_mentions = 0
GROUP BY a.technology, b.technology
