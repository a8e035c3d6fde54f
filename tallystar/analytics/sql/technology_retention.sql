WITH filled AS (
    FROM ({{technology_bridge}})
    WINDOW own AS (PARTITION BY response_id)
    QUALIFY sum(used_mentions) OVER own > 0 AND sum(wanted_mentions) OVER own > 0
)
SELECT technology, count(*) FILTER (used_mentions > 0 AND wanted_mentions > 0) AS keepers,
       count(*) FILTER (wanted_mentions = 0) AS leavers, count(*) FILTER (used_mentions = 0) AS newcomers,
       keepers / nullif(keepers + leavers, 0) AS retention
FROM filled
GROUP BY technology
