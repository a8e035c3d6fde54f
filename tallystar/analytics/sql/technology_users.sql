SELECT DISTINCT response_id, technology FROM ({{used_mentions}})
