WITH RECURSIVE described AS (
    SELECT response_id, items,
           (country_id, employment_id, dev_type_id, converted_comp_yearly, years_of_experience, age) AS profile
    FROM fact_responses JOIN ({{toolsets}}) USING (response_id)
    WHERE converted_comp_yearly IS NOT NULL
), links AS (
    SELECT a.response_id, b.response_id AS other
    FROM described a JOIN described b ON a.profile IS NOT DISTINCT FROM b.profile
    WHERE len(list_distinct(a.items || b.items)) - len(list_intersect(a.items, b.items)) <= 1
), reached(response_id, other) AS (
    FROM links
    UNION
    SELECT reached.response_id, links.other FROM reached JOIN links ON links.response_id = reached.other
)
SELECT response_id, min(other) AS group_id, count(*) AS group_size
FROM reached GROUP BY response_id HAVING count(*) > 1
