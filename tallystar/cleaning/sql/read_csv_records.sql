WITH records AS (
    SELECT file_no, record_no,
           map_from_entries(list((target, nullif(regexp_replace(cell, {{padding}}, '', 'g'), '')))
                            FILTER (target IS NOT NULL)) AS cells
    FROM ({{csv_cells}}) LEFT JOIN ({{resolve_csv_headers}}) USING (file_no, field_no)
    WHERE record_no > 0
    GROUP BY file_no, record_no
)
SELECT file_no, record_no, cells['response_id'] AS response_id, cells['country'] AS country,
       cells['employment'] AS employment, cells['dev_type'] AS dev_type,
       cells['converted_comp_yearly'] AS converted_comp_yearly, cells['years_code'] AS years_code,
       cells['language_worked_with'] AS language_worked_with,
       cells['language_want_to_work_with'] AS language_want_to_work_with, cells['age'] AS age,
       cells['remote_work'] AS remote_work, cells['ed_level'] AS ed_level, cells['main_branch'] AS main_branch
FROM records
