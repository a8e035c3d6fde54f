-- Sums are taken in whole cents, because DuckDB divides decimals as floating point.
SELECT *, converted_comp_yearly AS salary, (converted_comp_yearly * 100)::BIGINT AS cents,
       developer_type AS dev_type
FROM ({{named_facts}})
WHERE converted_comp_yearly IS NOT NULL AND country IS NOT NULL
