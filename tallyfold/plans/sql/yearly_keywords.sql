-- Words that are typical of each year's text files, by log-likelihood ratio.
WITH counts AS (
  SELECT CAST(year(modified_at AT TIME ZONE 'UTC') AS INTEGER) AS year, word, count(*) AS n
  FROM {tokenize} JOIN text_files USING (file_id) WHERE word != '' GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER (PARTITION BY year) AS r, sum(n) OVER (PARTITION BY word) AS c, sum(n) OVER () AS total FROM counts
), cells AS (
  SELECT year, word, n, r, c, total, unnest([
    {'o': n, 'e': 1.0 * r * c / total}, {'o': r - n, 'e': 1.0 * r * (total - c) / total},
    {'o': c - n, 'e': 1.0 * (total - r) * c / total}, {'o': total - r - c + n, 'e': 1.0 * (total - r) * (total - c) / total}], recursive := true)
  FROM sums WHERE n >= 5 AND n > 1.0 * r * c / total
)
SELECT year, word, n AS count, 1.0 * n / r AS share, 2 * sum(CASE WHEN o = 0 THEN 0 ELSE o * ln(o / e) END) AS score
FROM cells GROUP BY year, word, n, r HAVING score >= 10.83
