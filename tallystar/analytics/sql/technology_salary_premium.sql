SELECT technology, count(*) AS users, count(*) FILTER (difference_from_peer_average > 0) AS above_peers,
       list_sort(list(difference_from_peer_average))[(count(*) + 1) // 2] AS median_difference
FROM ({{salary_versus_peer_average}}) JOIN ({{technology_users}}) USING (response_id)
GROUP BY technology
