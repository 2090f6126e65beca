-- How many bars each file version added, corrected or left unchanged, by year.
WITH given AS (
  SELECT *, row(open, high, low, close, volume) AS v FROM {extract_bars}
  QUALIFY row_number() OVER (PARTITION BY symbol, bar_time, file_time, source_file ORDER BY line_no DESC) = 1
), compared AS (
  SELECT *, lag(v) OVER (PARTITION BY symbol, bar_time ORDER BY file_time, source_file) AS before FROM given
)
SELECT source_file, file_time, CAST(year(bar_time) AS INTEGER) AS year, count(*) FILTER (before IS NULL) AS added,
       count(*) FILTER (before IS NOT NULL AND v IS DISTINCT FROM before) AS changed,
       count(*) FILTER (v IS NOT DISTINCT FROM before) AS unchanged
FROM compared GROUP BY ALL
