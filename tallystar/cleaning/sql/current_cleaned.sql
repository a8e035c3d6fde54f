WITH raw AS ({{current_raw}}) FROM ({{cleaned_raw}})
