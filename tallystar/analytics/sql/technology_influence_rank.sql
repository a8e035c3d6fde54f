WITH RECURSIVE bridge AS ({{technology_bridge}}),
nodes AS (SELECT technology, count(*) OVER () AS k FROM bridge GROUP BY technology),
edges AS (
    SELECT a.technology AS source, b.technology AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.technology) AS share
    FROM bridge a JOIN bridge b USING (response_id)
    WHERE a.used_mentions > 0 AND b.used_mentions = 0
    GROUP BY a.technology, b.technology
), scores(step, technology, k, score) AS (
    SELECT 0, technology, k, 1 / k FROM nodes
    UNION ALL
    SELECT step + 1, technology, k,
           0.15 / k + 0.85 * (coalesce(received, 0)
                              + sum(if(technology IN (SELECT source FROM edges), 0, score)) OVER () / k)
    FROM scores LEFT JOIN (
        SELECT target AS technology, sum(score * share) AS received
        FROM scores JOIN edges ON source = scores.technology GROUP BY target
    ) USING (technology)
    WHERE step < 20
)
SELECT technology, score FROM scores WHERE step = 20
