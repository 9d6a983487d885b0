SELECT hour, status FROM parsed_log WHERE hour IS NOT NULL AND status IS NOT NULL
