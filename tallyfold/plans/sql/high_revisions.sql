-- When the known high of each year, month and day changed.
WITH versions AS (
  SELECT symbol, known_from, known_to, high, unnest([
    {'period': 'year', 'start': CAST(date_trunc('year', bar_time) AS DATE)}, {'period': 'month', 'start': CAST(date_trunc('month', bar_time) AS DATE)},
    {'period': 'day', 'start': CAST(bar_time AS DATE)}], recursive := true) FROM {bar_history}
), moments AS (
  SELECT DISTINCT symbol, period, start, known_from AS moment FROM versions
), highs AS (
  SELECT m.symbol, m.period, m.start, m.moment, max(v.high) AS max_high
  FROM moments m JOIN versions v ON m.symbol = v.symbol AND m.period = v.period AND m.start = v.start
    AND v.known_from <= m.moment AND (v.known_to IS NULL OR v.known_to > m.moment)
  GROUP BY ALL
), compared AS (
  SELECT *, lag(max_high) OVER (PARTITION BY symbol, period, start ORDER BY moment) AS previous_high FROM highs
)
SELECT symbol, period, start, moment AS known_from, max_high, previous_high
FROM compared WHERE max_high IS DISTINCT FROM previous_high
