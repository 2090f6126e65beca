-- Non-empty lines of the normalised texts found in at least two files.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), lines AS (
  SELECT file_id, unnest(string_split(t, chr(10))) AS line FROM norm
)
SELECT line, count(DISTINCT file_id) AS files, count(*) AS occurrences
FROM lines WHERE line <> '' GROUP BY line HAVING count(DISTINCT file_id) >= 2
