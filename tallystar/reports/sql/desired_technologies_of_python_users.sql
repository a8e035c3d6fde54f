SELECT technology, count(*) AS desired_count,
       row_number() OVER (ORDER BY count(*) DESC, technology) AS technology_rank
FROM ({{wanted_mentions}})
WHERE response_id IN (SELECT response_id FROM ({{used_mentions}}) WHERE technology = 'Python')
GROUP BY technology
QUALIFY technology_rank <= 3
