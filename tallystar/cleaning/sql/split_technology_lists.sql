SELECT row_no,
       list_filter(
           list_transform(string_split(coalesce(COLUMNS(* EXCLUDE row_no), ''), ';'),
                          lambda item: regexp_replace(item, {{padding}}, '', 'g')),
           lambda item: item <> '') AS "\0"
FROM (SELECT row_no, language_have_worked_with AS used, language_want_to_work_with AS wanted FROM survey_rows)
