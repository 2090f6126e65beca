-- Per token: files holding it and, per file in file_id order, its ascending token positions.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), toks AS (
  SELECT file_id, CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
), occ AS (
  SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word
  FROM (SELECT file_id, tokens, generate_subscripts(tokens, 1) AS i FROM toks)
), per_file AS (
  SELECT word, file_id, list(pos ORDER BY pos) AS positions FROM occ GROUP BY word, file_id
)
SELECT word, count(*) AS files, list({'file_id': file_id, 'positions': positions} ORDER BY file_id) AS postings
FROM per_file GROUP BY word
