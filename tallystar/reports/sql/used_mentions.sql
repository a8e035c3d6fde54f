SELECT response_id, trim(item, ' ') AS technology
FROM (SELECT response_id, unnest(string_split(language_worked_with, ';')) AS item FROM fact_responses)
WHERE technology <> ''
