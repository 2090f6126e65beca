-- EURUSD then EURGBP yearly maximum opens, positional union keeping duplicates.
SELECT substr(eurusd_date, 1, 4) AS year, max(eurusd_open) AS max_price FROM forex GROUP BY 1
UNION ALL
SELECT substr(eurgbp_date, 1, 4) AS yr, max(eurgbp_open) AS top FROM forex GROUP BY 1
