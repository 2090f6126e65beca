-- Sum of non-null values and row count per exact key (null keys form one group).
SELECT key, CAST(sum(value) AS BIGINT) AS total, count(*) AS pairs FROM kv_pairs GROUP BY key
