SELECT p.*, compensation_rank, difference_from_peer_average
FROM ({{salary_percentile_by_country}}) p
LEFT JOIN ({{compensation_rank_by_experience}}) USING (response_id)
LEFT JOIN ({{salary_versus_peer_average}}) USING (response_id)
