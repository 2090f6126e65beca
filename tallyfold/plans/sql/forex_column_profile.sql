-- Per catalog column: rows, nulls and distinct non-null values (-0.0 equals 0.0, NaN is one value).
WITH long AS (
  SELECT 'eurusd_date' AS column_name, eurusd_date AS value FROM forex
  UNION ALL
  SELECT 'eurusd_time' AS column_name, eurusd_time AS value FROM forex
  UNION ALL
  SELECT 'eurusd_open' AS column_name, CAST(eurusd_open + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurusd_max' AS column_name, CAST(eurusd_max + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurusd_min' AS column_name, CAST(eurusd_min + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurusd_close' AS column_name, CAST(eurusd_close + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurusd_volume' AS column_name, CAST(eurusd_volume + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_date' AS column_name, eurgbp_date AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_time' AS column_name, eurgbp_time AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_open' AS column_name, CAST(eurgbp_open + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_max' AS column_name, CAST(eurgbp_max + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_min' AS column_name, CAST(eurgbp_min + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_close' AS column_name, CAST(eurgbp_close + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurgbp_volume' AS column_name, CAST(eurgbp_volume + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurchf_date' AS column_name, eurchf_date AS value FROM forex
  UNION ALL
  SELECT 'eurchf_time' AS column_name, eurchf_time AS value FROM forex
  UNION ALL
  SELECT 'eurchf_open' AS column_name, CAST(eurchf_open + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurchf_max' AS column_name, CAST(eurchf_max + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurchf_min' AS column_name, CAST(eurchf_min + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurchf_close' AS column_name, CAST(eurchf_close + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
  UNION ALL
  SELECT 'eurchf_volume' AS column_name, CAST(eurchf_volume + CAST(0.0 AS FLOAT) AS VARCHAR) AS value FROM forex
)
SELECT column_name, count(*) AS rows, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values
FROM long GROUP BY column_name
