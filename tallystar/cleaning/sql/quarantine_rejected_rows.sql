SELECT row_no, batch_no,
       CASE WHEN id_text IS NULL THEN 'missing_id' WHEN c.country IS NULL THEN 'missing_country'
            ELSE 'bad_id' END AS reason,
       r.response_id AS raw_response_id, r.country AS raw_country
FROM ({{current_cleaned}}) c JOIN survey_rows r USING (row_no)
WHERE skipped
