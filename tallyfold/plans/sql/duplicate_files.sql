-- Files whose normalised text equals another file's, with the group's smallest id and size.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), g AS (
  SELECT file_id, min(file_id) OVER (PARTITION BY t) AS group_id, count(*) OVER (PARTITION BY t) AS copies FROM norm
)
SELECT file_id, group_id, copies FROM g WHERE copies >= 2
