SELECT u.technology AS used_technology, w.technology, count(*) AS desired_count,
       row_number() OVER (PARTITION BY u.technology ORDER BY count(*) DESC, w.technology) AS technology_rank
FROM ({{technology_users}}) u JOIN ({{wanted_mentions}}) w USING (response_id)
GROUP BY u.technology, w.technology
QUALIFY technology_rank <= 3
