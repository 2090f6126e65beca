-- The latest known close of each instrument at every minute in which any has a bar.
WITH bars AS {upsert_bars},
minutes AS (SELECT DISTINCT bar_time FROM bars)
SELECT m.bar_time, u.close AS eurusd_close, u.bar_time AS eurusd_time, g.close AS eurgbp_close, g.bar_time AS eurgbp_time,
       c.close AS eurchf_close, c.bar_time AS eurchf_time
FROM minutes m
ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'EURUSD') u ON m.bar_time >= u.bar_time
ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'EURGBP') g ON m.bar_time >= g.bar_time
ASOF LEFT JOIN (SELECT * FROM bars WHERE symbol = 'EURCHF') c ON m.bar_time >= c.bar_time
