-- EURUSD's year and open for every catalog row.
SELECT substr(eurusd_date, 1, 4) AS year, eurusd_open AS price FROM forex
