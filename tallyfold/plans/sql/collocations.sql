-- Adjacent word pairs whose log-likelihood ratio shows that they aren't together by chance.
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
), counted AS (
  SELECT first, second, count(*)::DOUBLE AS n FROM pairs WHERE first != '' AND second != '' GROUP BY 1, 2
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first) AS r, sum(n) OVER (PARTITION BY second) AS c, sum(n) OVER () AS t FROM counted
), cells AS (
  SELECT first, second, n, r, c, t, unnest([n, r - n, c - n, t - r - c + n]) AS seen,
         unnest([r * c, r * (t - c), (t - r) * c, (t - r) * (t - c)]) / t AS expected FROM sums
), scored AS (
  SELECT first, second, any_value(n) AS n, any_value(r * c / t) AS chance,
         2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score FROM cells GROUP BY 1, 2
)
SELECT first, second, n::BIGINT AS count, score FROM scored WHERE n >= 5 AND n > chance AND score >= 10.83
