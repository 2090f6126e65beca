-- Files containing each token and its total occurrences.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), toks AS (
  SELECT file_id, CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
)
SELECT word, count(DISTINCT file_id) AS files, count(*) AS count
FROM (SELECT file_id, unnest(tokens) AS word FROM toks) GROUP BY word
