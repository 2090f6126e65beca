-- Moving-average crossover trading for nine pairs of window lengths, against holding.
WITH series AS (
  SELECT symbol, bar_time, close, row_number() OVER w AS n, lag(close) OVER w AS previous
  FROM {upsert_bars} WHERE close > 0 WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
), means AS (
  SELECT *,
    avg(close) OVER (w ROWS 14 PRECEDING) AS m15, avg(close) OVER (w ROWS 29 PRECEDING) AS m30, avg(close) OVER (w ROWS 59 PRECEDING) AS m60,
    avg(close) OVER (w ROWS 119 PRECEDING) AS m120, avg(close) OVER (w ROWS 239 PRECEDING) AS m240, avg(close) OVER (w ROWS 479 PRECEDING) AS m480
  FROM series WINDOW w AS (PARTITION BY symbol ORDER BY bar_time)
), pairs AS (
  SELECT symbol, bar_time, close, n, previous, s.short_bars, l.long_bars,
    CASE s.short_bars WHEN 15 THEN m15 WHEN 30 THEN m30 ELSE m60 END
      - CASE l.long_bars WHEN 120 THEN m120 WHEN 240 THEN m240 ELSE m480 END AS apart
  FROM means, (VALUES (15), (30), (60)) s(short_bars), (VALUES (120), (240), (480)) l(long_bars)
), positions AS (
  SELECT *, CASE WHEN n < long_bars OR abs(apart) < 1e-8 THEN 0 ELSE sign(apart) END AS position FROM pairs
), held AS (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY symbol, short_bars, long_bars ORDER BY bar_time), 0) AS before FROM positions
)
SELECT symbol, short_bars, long_bars, count(*) AS bars, count(*) FILTER (position != before) AS trades,
       sum(before * coalesce(ln(close / previous), 0)) AS strategy_return,
       ln(arg_max(close, bar_time) / arg_min(close, bar_time)) AS hold_return
FROM held GROUP BY ALL
