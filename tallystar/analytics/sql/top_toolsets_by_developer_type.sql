SELECT developer_type AS dev_type, toolset, count(*) AS respondents,
       row_number() OVER (PARTITION BY developer_type ORDER BY count(*) DESC, toolset) AS toolset_rank
FROM ({{toolsets}}) JOIN fact_responses USING (response_id) JOIN dim_developer_type USING (dev_type_id)
GROUP BY developer_type, toolset
QUALIFY toolset_rank <= 3
