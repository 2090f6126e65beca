-- The merged table of yearly maximum highs: the same rows as the maxima over all valid lines.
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
)
, highs AS (
  SELECT 'EURUSD' AS symbol, split_part(f[1], '.', 1) AS year, CAST(f[4] AS DOUBLE) AS high FROM tagged WHERE reason IS NULL
  UNION ALL
  SELECT 'EURGBP', split_part(f[8], '.', 1), CAST(f[11] AS DOUBLE) FROM tagged WHERE reason IS NULL
)
SELECT symbol || '_' || year AS key, max(high) AS max_price FROM highs GROUP BY 1
