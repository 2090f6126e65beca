-- Every token occurrence with its 0-based position in its file.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), toks AS (
  SELECT file_id, CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
)
SELECT file_id, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS word, 1 AS value
FROM (SELECT file_id, tokens, generate_subscripts(tokens, 1) AS i FROM toks)
