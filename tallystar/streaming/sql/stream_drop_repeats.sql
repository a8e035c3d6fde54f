SELECT DISTINCT * EXCLUDE (row_no, batch_no) REPLACE (make_timestamp(epoch_us(submitted_at)) AS submitted_at)
FROM survey_rows
