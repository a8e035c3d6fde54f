SELECT {{response_columns}} FROM ({{named_facts}}) WHERE country IS NOT NULL
