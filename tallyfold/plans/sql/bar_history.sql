-- Every version of each bar with the span of time in which it was the known one.
WITH kept AS (
  SELECT *, row(open, high, low, close, volume) AS v FROM {extract_bars}
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time, file_time ORDER BY source_file DESC, line_no DESC) = 1
), compared AS (
  SELECT *, lag(v) OVER (PARTITION BY symbol, bar_time ORDER BY file_time) AS before FROM kept
)
SELECT symbol, bar_time, file_time AS known_from,
       lead(file_time) OVER (PARTITION BY symbol, bar_time ORDER BY file_time) AS known_to,
       open, high, low, close, volume, source_file
FROM compared WHERE before IS NULL OR v IS DISTINCT FROM before
