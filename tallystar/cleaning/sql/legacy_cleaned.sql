WITH raw AS ({{legacy_raw}}) FROM ({{cleaned_raw}})
