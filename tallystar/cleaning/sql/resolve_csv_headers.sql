WITH targets(target, candidates) AS (VALUES
    ('response_id', ['ResponseId', 'ResponseID']),
    ('country', ['Country']),
    ('employment', ['Employment']),
    ('dev_type', ['DevType', 'DevTypeName']),
    ('converted_comp_yearly', ['ConvertedCompYearly', 'ConvertedComp']),
    ('years_code', ['YearsCode', 'YearsCodePro', 'YearsCodeProfessional']),
    ('language_worked_with', ['LanguageHaveWorkedWith', 'LanguageWorkedWith']),
    ('language_want_to_work_with', ['LanguageWantToWorkWith']),
    ('age', ['Age']),
    ('remote_work', ['RemoteWork']),
    ('ed_level', ['EdLevel']),
    ('main_branch', ['MainBranch'])
), chosen AS (
    SELECT file_no, target, cell AS header_name, field_no
    FROM ({{csv_cells}}) JOIN targets ON list_contains(candidates, cell)
    WHERE record_no = 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_no, target ORDER BY list_position(candidates, cell), field_no DESC)
)
SELECT file_no, target, header_name, field_no
FROM (SELECT file_no, unnest((SELECT list(target) FROM targets)) AS target FROM survey_files)
LEFT JOIN chosen USING (file_no, target)
