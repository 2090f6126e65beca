-- Each catalog row as three long rows, one per instrument, values unchanged.
SELECT 'EURUSD' AS symbol, eurusd_date AS date, eurusd_time AS time, eurusd_open AS open, eurusd_max AS high,
       eurusd_min AS low, eurusd_close AS close, eurusd_volume AS volume FROM forex
UNION ALL
SELECT 'EURGBP', eurgbp_date, eurgbp_time, eurgbp_open, eurgbp_max, eurgbp_min, eurgbp_close, eurgbp_volume FROM forex
UNION ALL
SELECT 'EURCHF', eurchf_date, eurchf_time, eurchf_open, eurchf_max, eurchf_min, eurchf_close, eurchf_volume FROM forex
