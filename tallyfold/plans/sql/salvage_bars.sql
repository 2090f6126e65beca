-- The sound seven-field blocks of rejected quote lines.
WITH rejected AS (
  SELECT DISTINCT source_file, file_time, line_no, line FROM {validate_quote_lines} JOIN quote_lines USING (source_file, file_time, line_no)
  WHERE NOT valid
), fields AS (
  SELECT source_file, file_time, line_no, [trim(x, ' ' || chr(9) || chr(13)) FOR x IN string_split(line, ',')] AS f FROM rejected
), blocks AS (
  SELECT source_file, file_time, line_no, b.symbol, replace(f[b.pos + 1], '-', '.') AS day, f[b.pos + 1] AS written, f[b.pos + 2] AS minute,
         f[b.pos + 3] AS open, f[b.pos + 4] AS high, f[b.pos + 5] AS low, f[b.pos + 6] AS close, f[b.pos + 7] AS volume
  FROM fields, (VALUES ('EURUSD', 0), ('EURGBP', 7), ('EURCHF', 14)) b(symbol, pos)
), sound AS (
  SELECT symbol, try_strptime(day || ' ' || minute, '%Y.%m.%d %H:%M') AS bar_time, try_cast(open AS DOUBLE) AS open, try_cast(high AS DOUBLE) AS high,
         try_cast(low AS DOUBLE) AS low, try_cast(close AS DOUBLE) AS close, try_cast(volume AS BIGINT) AS volume, source_file, file_time, line_no
  FROM blocks
  WHERE regexp_full_match(written, '[0-9]{4}(\.[0-9]{2}\.[0-9]{2}|-[0-9]{2}-[0-9]{2})') AND regexp_full_match(minute, '([01][0-9]|2[0-3]):[0-5][0-9]')
    AND regexp_full_match(open, '[0-9]+\.[0-9]+') AND regexp_full_match(high, '[0-9]+\.[0-9]+') AND regexp_full_match(low, '[0-9]+\.[0-9]+')
    AND regexp_full_match(close, '[0-9]+\.[0-9]+') AND regexp_full_match(volume, '[0-9]+')
)
SELECT s.*, c.bar_time IS NULL AS new_minute
FROM sound s LEFT JOIN {upsert_bars} c ON s.symbol = c.symbol AND s.bar_time = c.bar_time
WHERE s.bar_time IS NOT NULL AND s.volume IS NOT NULL
