WITH members AS ({{extend_dimensions}}), delivered AS (SELECT count(*) AS ids FROM ({{keyed_export}})),
counted AS (
    SELECT false AS is_loaded, count(*) AS facts,
           count(COLUMNS(['country_id', 'employment_id', 'dev_type_id', 'converted_comp_yearly']))
    FROM fact_responses
    UNION ALL BY NAME
    SELECT true AS is_loaded, count(*) AS facts,
           count(COLUMNS(['country_id', 'employment_id', 'dev_type_id', 'converted_comp_yearly']))
    FROM ({{load_star_incremental}})
), stages(stage, is_loaded, pending_facts) AS (
    VALUES ('copied', false, (SELECT count(*) FROM fact_responses)), ('arranged', false, 0),
           ('loaded', true, (FROM delivered)), ('restored', true, 0)
)
SELECT stage, access_path, facts, filled_facts, pending_facts,
       CASE WHEN stage = 'copied' THEN 'missing' WHEN pending_facts > 0 THEN 'stale' ELSE 'in_place' END AS status
FROM (FROM counted UNPIVOT (filled_facts FOR access_path IN (COLUMNS(* EXCLUDE (is_loaded, facts)))))
JOIN stages USING (is_loaded)
