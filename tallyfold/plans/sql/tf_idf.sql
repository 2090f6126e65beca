-- tf, idf = ln(N / df) and tf * idf for every file and distinct token.
WITH norm AS (
  SELECT file_id, regexp_replace(regexp_replace(content, '\r\n?', chr(10), 'g'), '\n\z', '') AS t
  FROM text_files WHERE content IS NOT NULL
), toks AS (
  SELECT file_id, CASE WHEN t = '' THEN [''] WHEN regexp_full_match(t, '[ \n\t]+') THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(t, '[ \n\t]+\z', ''), '[ \n\t]') END AS tokens
  FROM norm
), occ AS (
  SELECT file_id, unnest(tokens) AS word, len(tokens) AS n FROM toks
), per_file AS (
  SELECT file_id, word, n, count(*) AS c FROM occ GROUP BY 1, 2, 3
), df AS (
  SELECT word, count(*) AS df FROM per_file GROUP BY word
), total AS (
  SELECT count(DISTINCT file_id) AS n_files FROM per_file
)
SELECT p.file_id, p.word, p.c / p.n AS tf, ln(t.n_files / d.df) AS idf, (p.c / p.n) * ln(t.n_files / d.df) AS tfidf
FROM per_file p JOIN df d USING (word), total t
