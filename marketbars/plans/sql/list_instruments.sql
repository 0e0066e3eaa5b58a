SELECT CAST(to_json(list(symbol ORDER BY symbol)) AS VARCHAR) AS symbols, count(*) AS symbol_count FROM instruments
