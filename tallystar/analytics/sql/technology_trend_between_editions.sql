WITH uses AS (
    SELECT DISTINCT edition, response_id, trim(item, ' ') AS technology
    FROM (SELECT *, unnest(string_split(language_worked_with, ';')) AS item FROM ({{combine_survey_editions}}))
    WHERE technology <> ''
), shares AS (
    SELECT technology, count(*) FILTER (edition = 'legacy') AS legacy_users,
           count(*) FILTER (edition = 'current') AS current_users,
           legacy_users / (SELECT greatest(count(DISTINCT response_id), 1) FROM uses WHERE edition = 'legacy')
               AS legacy_share,
           current_users / (SELECT greatest(count(DISTINCT response_id), 1) FROM uses WHERE edition = 'current')
               AS current_share
    FROM uses GROUP BY technology
)
SELECT *, current_share / nullif(legacy_share, 0) AS growth FROM shares
