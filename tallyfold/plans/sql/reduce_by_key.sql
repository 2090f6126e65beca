-- Alternating sum v1 - v2 + v3 ... of each key's values in input then position order; nulls count as 0.
SELECT key, CAST(sum(coalesce(value, 0) * CASE WHEN rn % 2 = 1 THEN 1 ELSE -1 END) AS BIGINT) AS result
FROM (SELECT key, value, row_number() OVER (PARTITION BY key ORDER BY input_id, pos) AS rn FROM kv_pairs)
GROUP BY key
