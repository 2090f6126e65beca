-- Per file: UTF-8 bytes, code points, lines, tokens and distinct tokens; nulls for null content.
WITH norm AS (
  SELECT file_id, content, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files
), toks AS (
  SELECT file_id, content, t, CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
)
SELECT file_id, CAST(strlen(content) AS BIGINT) AS bytes, CAST(length(content) AS BIGINT) AS chars,
       CAST(CASE WHEN t IS NULL THEN NULL WHEN t = '' THEN 0 ELSE length(t) - length(replace(t, chr(10), '')) + 1 END AS BIGINT) AS lines,
       CAST(len(tokens) AS BIGINT) AS tokens, CAST(len(list_distinct(tokens)) AS BIGINT) AS distinct_tokens
FROM toks
