"""Mixing documents of several sources to target weights.

Every source's documents are shuffled and laid end to end, and this row of
words is cut into blocks of equal size. The mix is a schedule of slots, one
block each. Slot ``i`` belongs to the source in whose share of the cumulative
weights the point ``i * golden ratio mod 1`` falls. These points fill the unit
interval evenly from any start, so each stretch of the schedule keeps the
weights. The ``k``-th slot of a source takes its ``k``-th block, and the row
starts over when it is used up.

Everything runs as DataFrame operations. Running totals over a source are
taken in two levels, bucket by bucket, so that a source with a large share of
all rows is never in one task. Only tables with one row for each source, the
list that the weights are given for, are ordered as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# The golden ratio's fraction in units of 10**-18.
GOLDEN = 618_033_988_749_894_848
# Rows that a running total covers in one step.
ROWS_PER_BUCKET = 20_000
# Points of the schedule that are looked up under one key.
POINTS_PER_KEY = 4_096


@dataclass(frozen=True)
class Mix:
    """How much of each source the mix takes.

    Sources in order of their names (by code point, null last) have the
    ``weights``, repeated as often as needed. They share ``total`` times all
    words by weight, but none is taken more than ``most_passes`` times; what
    that leaves over is shared among the others by weight.
    """

    weights: Sequence[int] = (3, 1, 2)
    total: float = 1.5
    most_passes: int = 2
    block_words: int = 512


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, mix: Mix) -> DataFrame:
    """``source_no, source, docs, source_size, target`` for each source of ``source, size`` rows."""
    whole = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*map(F.lit, mix.weights))
    sources = (
        sizes.groupBy("source")
        .agg(F.count("*").alias("docs"), F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.get(weights, F.col("source_no") % len(mix.weights)))
        .withColumn("most", mix.most_passes * F.col("source_size"))
    )
    # Sources reach their limit in the order of limit by weight. Had all before
    # one reached theirs, it and those after it would share the rest at this level.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    full = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", (mix.total * F.sum("source_size").over(whole) - full) / others)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    share = F.max(fits).over(whole) * F.col("weight")
    return sources.select(
        "source_no", "source", "docs", "source_size", F.least(F.col("most").cast("double"), share).alias("target")
    )


def _before(rows: DataFrame, bucket: str, order: str, amount: Column, name: str) -> DataFrame:
    """Add the total of ``amount`` over the rows before each in its source, by ``bucket`` and then ``order``."""
    earlier = (Window.unboundedPreceding, -1)
    totals = rows.groupBy("source_no", bucket).agg(F.sum(amount).alias("in_bucket"))
    by_bucket = Window.partitionBy("source_no").orderBy(bucket).rowsBetween(*earlier)
    totals = totals.withColumn("earlier_buckets", F.coalesce(F.sum("in_bucket").over(by_bucket), F.lit(0)))
    inside = Window.partitionBy("source_no", bucket).orderBy(order).rowsBetween(*earlier)
    joined = rows.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(
        totals.drop("in_bucket"), ["source_no", bucket]
    )
    return joined.withColumn(name, F.col("earlier_buckets") + F.col("inside")).drop("earlier_buckets", "inside", bucket)


def schedule(targets: DataFrame, mix: Mix) -> DataFrame:
    """``source_no, slot, nth``: the ``nth`` slot (from 0) of each source is slot ``slot`` of the mix.

    A source has as many slots as its target needs. ``n`` points leave no gap
    over ``1.9 / n`` of the interval, so twice as many points as slots give
    every source enough; it takes the first ones.
    """
    by_name = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("target > 0").select("source_no", F.ceil(F.col("target") / mix.block_words).alias("slots"))
    shares = shares.withColumn("end", F.sum("slots").over(by_name))
    slots = shares.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0]
    position = F.expr(f"cast(floor(pmod(cast(id as decimal(18, 0)) * {GOLDEN}, 1000000000000000000) * {slots} / 1000000000000000000) as bigint)")
    points = targets.sparkSession.range(2 * slots + 8).select(F.col("id").alias("slot"), position.alias("position"))
    points = points.withColumn("key", F.floor(F.col("position") / POINTS_PER_KEY))
    ranges = shares.withColumn(
        "key", F.explode(F.expr(f"sequence((end - slots) div {POINTS_PER_KEY}, (end - 1) div {POINTS_PER_KEY})"))
    )
    placed = points.join(ranges, "key").where("position >= end - slots and position < end")
    placed = placed.select("source_no", "slots", "slot", F.floor(F.col("slot") / ROWS_PER_BUCKET).alias("stretch"))
    return _before(placed, "stretch", "slot", F.lit(1), "nth").where("nth < slots").select("source_no", "slot", "nth")


def mix_documents(
    docs: DataFrame, mix: Mix = Mix(), seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> tuple[DataFrame, DataFrame]:
    """The sizes and targets of all documents, and the pieces of them that the mix takes.

    The first frame has ``doc, size`` (words), ``source_size`` and ``target``
    (words of its source, and how many of them the mix should take) for every
    row of ``docs``. The second has one row for each piece: ``slot`` (its
    place in the mix), ``doc, pass`` (from 0), ``start`` (words of the
    document before it) and ``words``. The same input and ``seed`` give the
    same mix. Null and empty texts have no words and no pieces, a null source
    is a source like others, and an empty table gives empty frames. ``doc_id``
    must be unique; other columns are ignored.
    """
    sizes = docs.select(F.col(doc_id).alias("doc"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sizes = stored(sizes, "sizes")
    targets = stored(source_targets(sizes, mix), "targets")
    named = targets.withColumnRenamed("source", "name")
    sized = sizes.join(named, F.col("source").eqNullSafe(F.col("name")))
    shuffled = sized.where("size > 0").select(
        "source_no", "doc", "size", "source_size", "target", F.xxhash64(F.lit(seed), "doc").alias("mixed"), "docs"
    )
    buckets = F.expr(f"cast(shiftrightunsigned(mixed, 33) * ceil(docs / {ROWS_PER_BUCKET}) / {2**31} as bigint)")
    row = _before(shuffled.withColumn("bucket", buckets), "bucket", "mixed", F.col("size"), "before")
    passes = row.withColumn("pass", F.explode(F.expr(f"sequence(0, {mix.most_passes - 1})")))
    passes = passes.withColumn("first", F.col("pass") * F.col("source_size") + F.col("before"))
    end = F.least(F.col("first") + F.col("size"), F.round("target").cast("bigint"))
    taken = passes.withColumn("end", end).where("first < end")
    block = mix.block_words
    cut = taken.withColumn("nth", F.explode(F.expr(f"sequence(first div {block}, (end - 1) div {block})")))
    pieces = cut.join(schedule(targets, mix), ["source_no", "nth"]).select(
        "slot",
        "doc",
        "pass",
        (F.greatest("first", F.col("nth") * block) - F.col("first")).alias("start"),
        (F.least("end", (F.col("nth") + 1) * block) - F.greatest("first", F.col("nth") * block)).alias("words"),
    )
    return sized.select("doc", "size", "source_size", "target"), pieces


def first_words(text: Column, words: Column) -> Column:
    """The text up to the end of its ``words``-th word, with its white space."""
    each = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(each, F.lit(1), words.cast("int")), "")


def mixed_texts(
    docs: DataFrame, mix: Mix = Mix(), seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source"
) -> DataFrame:
    """The rows of ``docs`` in the order of the mix, once for each pass that takes a document.

    Where the end of its source's target cuts a document, its text ends there
    too in that pass.
    """
    sizes, pieces = mix_documents(docs, mix, seed, doc_id, text, source)
    uses = pieces.groupBy("doc", "pass").agg(F.min(F.struct("slot", "start")).alias("place"), F.sum("words").alias("taken"))
    uses = uses.join(sizes.select("doc", "size"), "doc")
    uses = uses.select(
        F.col("doc").alias("__mixed_doc"),
        F.col("place.slot").alias("__mix_slot"),
        F.when(F.col("taken") < F.col("size"), F.col("taken")).alias("__mix_words"),
    )
    mixed = docs.join(uses, F.col(doc_id) == F.col("__mixed_doc"))
    ordered = mixed.repartitionByRange("__mix_slot").sortWithinPartitions("__mix_slot", "__mixed_doc")
    cut = F.when(F.col("__mix_words").isNull(), docs[text]).otherwise(first_words(docs[text], F.col("__mix_words")))
    return ordered.select(*(cut.alias(c) if c == text else docs[c] for c in docs.columns))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its source's target and how many of its words the mix takes."""
    sizes, pieces = mix_documents(read_table(spark, tables_dir, "documents"))
    taken = pieces.groupBy("doc").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc", "left").select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )
