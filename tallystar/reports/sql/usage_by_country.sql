SELECT country, technology, count(*) AS usage_count
FROM ({{used_mentions}}) JOIN fact_responses USING (response_id) JOIN dim_country USING (country_id)
GROUP BY ALL
