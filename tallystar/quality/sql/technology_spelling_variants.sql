WITH spellings AS (
    SELECT technology AS spelling, count(*) AS mentions
    FROM (({{used_mentions}}) UNION ALL ({{wanted_mentions}})) GROUP BY ALL
)
SELECT spelling, first_value(spelling) OVER (family ORDER BY mentions DESC, spelling) AS usual_spelling,
       mentions
FROM spellings
WINDOW family AS (PARTITION BY lower(regexp_replace(spelling, {{padding}}, '', 'g')))
QUALIFY count(*) OVER family > 1
