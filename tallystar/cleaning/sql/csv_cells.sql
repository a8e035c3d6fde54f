-- Every field of every file, the header being record 0. A separator counts after an even number of quotes.
WITH lines AS (
    SELECT file_no, line, line_no,
           coalesce(sum(len(string_split(line, '"')) - 1) OVER earlier, 0) % 2 = 0 AS opens
    FROM (
        SELECT file_no, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
        FROM (SELECT file_no, string_split(regexp_replace(content, '^\x{FEFF}', ''), chr(10)) AS pieces
              FROM survey_files)
    )
    WINDOW earlier AS (PARTITION BY file_no ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), joined AS (
    SELECT file_no, place, regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\r$', '') AS record
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY file_no ORDER BY line_no) AS place FROM lines)
    GROUP BY file_no, place
), records AS (
    SELECT file_no, row_number() OVER (PARTITION BY file_no ORDER BY place) - 1 AS record_no,
           string_split(record, ',') AS pieces
    FROM joined WHERE record <> '' OR place = 1
), pieces AS (
    SELECT *, coalesce(sum(len(string_split(piece, '"')) - 1) OVER earlier, 0) % 2 = 0 AS opens
    FROM (SELECT file_no, record_no, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS piece_no
          FROM records)
    WINDOW earlier AS (
        PARTITION BY file_no, record_no ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), fields AS (
    SELECT file_no, record_no, field_no, string_agg(piece, ',' ORDER BY piece_no) AS field
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY file_no, record_no ORDER BY piece_no)::INT AS field_no
          FROM pieces)
    GROUP BY ALL
)
SELECT file_no, record_no, field_no, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS cell
FROM fields
