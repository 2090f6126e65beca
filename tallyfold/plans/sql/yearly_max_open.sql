-- Yearly maximum open of EURUSD and EURGBP from leniently parsed lines, without the instrument.
WITH lines AS (
  SELECT row_number() OVER () AS rid, source_file, file_time, line_no, string_split(line, ',') AS f FROM quote_lines
), cells AS (
  SELECT rid, i, NULLIF(f[i], '') AS v FROM lines, range(1, 22) AS r(i)
), parsed AS (
  SELECT rid, i, v, CASE WHEN regexp_full_match(regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS FLOAT) WHEN regexp_full_match(regexp_replace(v, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?NaN') THEN CAST('NaN' AS FLOAT) END AS num FROM cells
), blocks AS (
  SELECT rid, (i - 1) // 7 AS b,
         max(CASE WHEN (i - 1) % 7 = 0 THEN v END) AS date,
         max(CASE WHEN (i - 1) % 7 = 2 THEN num END) AS open,
         max(CASE WHEN (i - 1) % 7 = 3 THEN num END) AS high,
         max(CASE WHEN (i - 1) % 7 = 4 THEN num END) AS low,
         max(CASE WHEN (i - 1) % 7 = 5 THEN num END) AS close
  FROM parsed GROUP BY rid, b
)
SELECT substr(date, 1, 4) AS year, max(open) AS max_open FROM blocks WHERE b < 2 GROUP BY b, substr(date, 1, 4)
