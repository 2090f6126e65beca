-- Per file version: distinct lines, valid lines, EURUSD bar span, landing delay and out-of-order valid lines.
WITH trimmed AS (
  SELECT source_file, file_time, line_no, line, trim(line, ' ' || chr(9) || chr(13)) AS t FROM quote_lines
), split AS (
  SELECT *, string_split(t, ',') AS f FROM trimmed
), tagged AS (
  SELECT source_file, file_time, line_no, line, f, CASE
    WHEN t = '' THEN 'blank'
    WHEN NOT (len(f) = 21 OR (len(f) = 22 AND f[22] = '')) THEN 'fields'
    WHEN NOT (regexp_full_match(f[1], '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND try_strptime(f[1], '%Y.%m.%d') IS NOT NULL
          AND regexp_full_match(f[8], '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND try_strptime(f[8], '%Y.%m.%d') IS NOT NULL
          AND regexp_full_match(f[15], '[0-9]{4}\.[0-9]{2}\.[0-9]{2}') AND try_strptime(f[15], '%Y.%m.%d') IS NOT NULL) THEN 'date'
    WHEN NOT (regexp_full_match(f[2], '([01][0-9]|2[0-3]):[0-5][0-9]') AND regexp_full_match(f[9], '([01][0-9]|2[0-3]):[0-5][0-9]')
          AND regexp_full_match(f[16], '([01][0-9]|2[0-3]):[0-5][0-9]')) THEN 'time'
    WHEN NOT (regexp_full_match(f[3], '[0-9]+\.[0-9]+') AND regexp_full_match(f[4], '[0-9]+\.[0-9]+')
          AND regexp_full_match(f[5], '[0-9]+\.[0-9]+') AND regexp_full_match(f[6], '[0-9]+\.[0-9]+') AND regexp_full_match(f[7], '[0-9]+')
          AND regexp_full_match(f[10], '[0-9]+\.[0-9]+') AND regexp_full_match(f[11], '[0-9]+\.[0-9]+')
          AND regexp_full_match(f[12], '[0-9]+\.[0-9]+') AND regexp_full_match(f[13], '[0-9]+\.[0-9]+') AND regexp_full_match(f[14], '[0-9]+')
          AND regexp_full_match(f[17], '[0-9]+\.[0-9]+') AND regexp_full_match(f[18], '[0-9]+\.[0-9]+')
          AND regexp_full_match(f[19], '[0-9]+\.[0-9]+') AND regexp_full_match(f[20], '[0-9]+\.[0-9]+') AND regexp_full_match(f[21], '[0-9]+')) THEN 'number'
  END AS reason
  FROM split
), dd AS (
  SELECT DISTINCT source_file, file_time, line_no, f, reason FROM tagged
), v AS (
  SELECT source_file, file_time, line_no, strptime(f[1] || ' ' || f[2], '%Y.%m.%d %H:%M') AS bt FROM dd WHERE reason IS NULL
), o AS (
  SELECT *, lag(bt) OVER (PARTITION BY source_file, file_time ORDER BY line_no) AS prev_bt FROM v
), s AS (
  SELECT source_file, file_time, count(*) AS valid_lines, min(bt) AS first_bar, max(bt) AS last_bar,
         count(*) FILTER (WHERE bt < prev_bt) AS out_of_order
  FROM o GROUP BY 1, 2
), c AS (
  SELECT source_file, file_time, count(*) AS lines FROM dd GROUP BY 1, 2
)
SELECT c.source_file, c.file_time, c.lines, coalesce(s.valid_lines, 0) AS valid_lines, s.first_bar, s.last_bar,
       CAST(floor((epoch(c.file_time) - epoch(s.last_bar)) / 60) AS BIGINT) AS lateness_minutes,
       coalesce(s.out_of_order, 0) AS out_of_order
FROM c LEFT JOIN s USING (source_file, file_time)
