-- Tokens of the text files (input 0, value 1) followed by the key/value pairs (input 1).
WITH norm AS (
  SELECT regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), toks AS (
  SELECT CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
)
SELECT 0 AS input_no, unnest(tokens) AS key, 1 AS value FROM toks
UNION ALL
SELECT 1, key, value FROM kv_pairs
