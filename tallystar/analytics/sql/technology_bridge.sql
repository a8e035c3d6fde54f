SELECT response_id, technology, count(*) FILTER (used) AS used_mentions,
       count(*) FILTER (NOT used) AS wanted_mentions
FROM (SELECT *, true AS used FROM ({{used_mentions}}) UNION ALL SELECT *, false FROM ({{wanted_mentions}}))
GROUP BY ALL
