SELECT access_path, lookup_value, count(*) AS responses, sum(converted_comp_yearly) AS salary_total
FROM (SELECT *, floor(floor(converted_comp_yearly) / 10000)::BIGINT AS salary_band FROM fact_responses)
UNPIVOT INCLUDE NULLS (lookup_value FOR access_path IN (country_id, employment_id, dev_type_id, salary_band))
GROUP BY ALL
