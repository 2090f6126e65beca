-- The sum of each exact key's values, under the key in lower case and without spaces at its end.
SELECT rtrim(translate(k, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ') AS key, value
FROM (SELECT key AS k, CAST(sum(coalesce(value, 0)) AS BIGINT) AS value FROM kv_pairs GROUP BY 1)
