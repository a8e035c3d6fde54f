SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_day,
       nullif(regexp_replace(country, {{padding}}, '', 'g'), '') AS country,
       count(*) AS submissions, count(DISTINCT batch_no) AS deliveries
FROM survey_rows
WHERE submitted_at IS NOT NULL
GROUP BY 1, 2
