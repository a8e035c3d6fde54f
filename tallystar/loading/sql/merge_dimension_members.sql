WITH uses AS (
    SELECT dimension_name, member_id, count(*) AS facts
    FROM (SELECT country_id AS country, employment_id AS employment, dev_type_id AS developer_type FROM fact_responses)
    UNPIVOT (member_id FOR dimension_name IN (country, employment, developer_type))
    GROUP BY ALL
), members AS (
    SELECT dimension_name, member_id, member_name, coalesce(facts, 0) AS facts_before,
           nfc_normalize(lower(regexp_replace(member_name, {{padding}}, '', 'g'))) AS spelling
    FROM ({{stored_members}}) LEFT JOIN uses USING (dimension_name, member_id)
)
SELECT dimension_name, member_id, member_name, facts_before,
       first(member_id) OVER (alike ORDER BY facts_before DESC, member_id) AS surviving_id,
       CASE WHEN surviving_id = member_id THEN sum(facts_before) OVER alike ELSE 0 END::BIGINT AS facts_after
FROM members
WINDOW alike AS (PARTITION BY dimension_name, spelling)
