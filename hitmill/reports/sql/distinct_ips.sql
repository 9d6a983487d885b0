SELECT DISTINCT ip FROM parsed_log WHERE ip IS NOT NULL AND hour IS NOT NULL
