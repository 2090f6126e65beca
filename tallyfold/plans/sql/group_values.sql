-- Each key's values ordered by input then position, nulls kept.
SELECT key, list(value ORDER BY input_id, pos) AS "values", count(*) AS count FROM kv_pairs GROUP BY key
