-- Highest close per instrument and month yyyy.MM, accepting yyyy.MM.dd and yyyy-MM-dd dates.
WITH long AS (
  SELECT 'EURUSD' AS symbol, replace(substr(eurusd_date, 1, 7), '-', '.') AS month, eurusd_close AS close FROM forex
  UNION ALL
  SELECT 'EURGBP', replace(substr(eurgbp_date, 1, 7), '-', '.'), eurgbp_close FROM forex
  UNION ALL
  SELECT 'EURCHF', replace(substr(eurchf_date, 1, 7), '-', '.'), eurchf_close FROM forex
)
SELECT symbol, month, max(close) AS max_close
FROM long WHERE regexp_full_match(month, '[0-9]{4}\.[0-9]{2}')
GROUP BY symbol, month
