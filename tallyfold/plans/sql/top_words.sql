-- The hundred most frequent tokens, by count descending then word ascending.
WITH norm AS (
  SELECT file_id, content, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files
), toks AS (
  SELECT file_id, content, t, CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
), counts AS (
  SELECT word, count(*) AS count FROM (SELECT unnest(tokens) AS word FROM toks WHERE tokens IS NOT NULL) GROUP BY word
)
SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word ASC) AS rank, word, count FROM counts) WHERE rank <= 100
