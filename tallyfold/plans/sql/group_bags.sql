-- Bag size and maximum open per instrument and year of the catalog table.
SELECT 'EURUSD' AS symbol, substr(eurusd_date, 1, 4) AS year, count(*) AS bag_size, max(eurusd_open) AS max_open
FROM forex GROUP BY 2
UNION ALL
SELECT 'EURGBP' AS symbol, substr(eurgbp_date, 1, 4) AS year, count(*) AS bag_size, max(eurgbp_open) AS max_open
FROM forex GROUP BY 2
