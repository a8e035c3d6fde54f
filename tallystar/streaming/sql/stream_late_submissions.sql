WITH timed AS (SELECT batch_no, make_timestamp(epoch_us(submitted_at)) AS sent FROM survey_rows),
cutoffs AS (
    SELECT batch_no, (SELECT max(sent) FROM timed t WHERE t.batch_no < b.batch_no) - INTERVAL 168 HOUR AS cutoff
    FROM (SELECT DISTINCT batch_no FROM timed) b
)
SELECT batch_no, cutoff, count(sent) - count(*) FILTER (sent < cutoff) AS on_time,
       count(*) FILTER (sent < cutoff) AS late, count(*) FILTER (sent IS NULL) AS undated
FROM timed JOIN cutoffs USING (batch_no)
GROUP BY batch_no, cutoff
