-- Per-key frequency and value statistics.
SELECT key, count(*) AS rows, count(*) / (SELECT count(*) FROM kv_pairs) AS share,
       count(*) - count(value) AS null_values, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT input_id) AS inputs
FROM kv_pairs GROUP BY key
