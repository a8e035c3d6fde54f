SELECT batch_no, response_id, if(response_id IS NULL, 'null_key', 'duplicate_key') AS violation,
       sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM fact_staged GROUP BY ALL)
GROUP BY batch_no, response_id
HAVING response_id IS NULL OR sum(copies) > 1
