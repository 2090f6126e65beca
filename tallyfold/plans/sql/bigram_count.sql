-- Adjacent token pairs within each file, counted over all files.
WITH norm AS (
  SELECT file_id, content, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files
), toks AS (
  SELECT file_id, content, t, CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
), pairs AS (
  SELECT tokens[i] AS first, tokens[i + 1] AS second FROM (SELECT tokens, generate_subscripts(tokens, 1) AS i FROM toks WHERE tokens IS NOT NULL)
  WHERE i < len(tokens)
)
SELECT first, second, count(*) AS count FROM pairs GROUP BY 1, 2
