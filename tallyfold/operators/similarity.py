"""Near-duplicate search over text files with MinHash and banded locality-sensitive hashing.

Files are sets of hashed 5-token shingles. Identical sets are collapsed
first, so copies never multiply bucket sizes. Each distinct set gets a
MinHash signature of ``bands * rows`` values (per-set minimum aggregates
over its exploded shingles, partially aggregated where the file was read); two sets become a candidate
when all ``rows`` values of some band agree. Candidates are then verified
with their exact Jaccard similarity, so the reported similarity is exact.
A pair with Jaccard 0.9 is missed with probability ``(1 - 0.9**rows)**bands``
(about 2e-8 with the defaults).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.text import shingle_hashes
from tallyfold.operators.text import with_tokens


def near_duplicate_pairs(files: DataFrame, width: int = 5, bands: int = 20, rows: int = 5,
                         threshold: float = 0.8, materialize: bool = True) -> DataFrame:
    """``file_a, file_b, similarity`` for file pairs (a < b) whose shingle Jaccard is >= threshold.

    With ``materialize`` the shingle sets are checkpointed once to the
    session's checkpoint folder, since four branches of the plan read them.
    """
    shingles = with_tokens(files).where(F.size("tokens") >= width).select(
        "file_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("tokens"), width))).alias("sh"))
    keyed = shingles.withColumn("set_id", F.sha2(F.concat_ws(",", F.col("sh").cast("array<string>")), 256))
    if materialize:
        keyed = keyed.checkpoint(eager=True)
    members = keyed.select("set_id", "file_id")
    sets = keyed.groupBy("set_id").agg(F.first("sh").alias("sh"))

    k = bands * rows
    exploded = sets.select("set_id", F.explode("sh").alias("s"))
    mins = exploded.groupBy("set_id").agg(*[F.min(F.xxhash64("s", F.lit(j))).alias(f"m{j}") for j in range(k)])
    signed = mins.select("set_id", F.array(*[F.col(f"m{j}") for j in range(k)]).alias("sig"))
    band_keys = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                            lambda b: F.xxhash64(b, F.slice(F.col("sig"), b * rows + 1, rows)))
    buckets = signed.select("set_id", F.explode(band_keys).alias("bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    candidates = a.join(b, F.col("a.bucket") == F.col("b.bucket")).where(F.col("a.set_id") < F.col("b.set_id")).select(
        F.col("a.set_id").alias("sa"), F.col("b.set_id").alias("sb")).distinct()
    sx, sy = sets.alias("x"), sets.alias("y")
    verified = candidates.join(sx, F.col("sa") == F.col("x.set_id")).join(sy, F.col("sb") == F.col("y.set_id")).select(
        "sa", "sb",
        (F.size(F.array_intersect("x.sh", "y.sh")) / F.size(F.array_union("x.sh", "y.sh"))).alias("similarity"),
    ).where(F.col("similarity") >= threshold)

    ma, mb = members.alias("ma"), members.alias("mb")
    across = verified.join(ma, F.col("sa") == F.col("ma.set_id")).join(mb, F.col("sb") == F.col("mb.set_id")).select(
        F.least("ma.file_id", "mb.file_id").alias("file_a"), F.greatest("ma.file_id", "mb.file_id").alias("file_b"),
        "similarity")
    within = ma.join(mb, "set_id").where(F.col("ma.file_id") < F.col("mb.file_id")).select(
        F.col("ma.file_id").alias("file_a"), F.col("mb.file_id").alias("file_b"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
