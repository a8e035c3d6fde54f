WITH delivered AS ({{current_responses}}), stored AS (SELECT {{response_columns}} FROM ({{named_facts}}))
SELECT 'before' AS side, * FROM stored
UNION ALL SELECT 'after', * FROM delivered
UNION ALL SELECT 'after', * FROM stored ANTI JOIN delivered USING (response_id)
