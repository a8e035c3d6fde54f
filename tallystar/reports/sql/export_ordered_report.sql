SELECT row_number() OVER (ORDER BY years_of_experience, compensation_rank, response_id) AS line_no, *
FROM ({{compensation_rank_by_experience}})
