WITH members AS ({{build_dimensions}}) FROM ({{keyed_export}})
