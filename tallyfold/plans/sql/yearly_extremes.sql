-- Yearly max open, high, close and min low per instrument of the catalog table.
SELECT 'EURUSD' AS symbol, substr(eurusd_date, 1, 4) AS year, max(eurusd_open) AS max_open,
       max(eurusd_max) AS max_high, min(eurusd_min) AS min_low, max(eurusd_close) AS max_close
FROM forex GROUP BY 2
UNION ALL
SELECT 'EURGBP', substr(eurgbp_date, 1, 4), max(eurgbp_open), max(eurgbp_max), min(eurgbp_min), max(eurgbp_close)
FROM forex GROUP BY 2
UNION ALL
SELECT 'EURCHF', substr(eurchf_date, 1, 4), max(eurchf_open), max(eurchf_max), min(eurchf_min), max(eurchf_close)
FROM forex GROUP BY 2
