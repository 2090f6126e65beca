"""Jobs of the raw quote feed: validation and quarantine, deduplication, bars and monitoring.

A *file version* is ``(source_file, file_time)``. A file version never
changes, and a repeated listing of one of its lines carries the same text,
so ``(source_file, file_time, line_no)`` identifies a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import quotes as q
from tallyfold.functions.time import bar_timestamp, ltz_epoch_seconds, ntz_epoch_seconds
from tallyfold.operators import bars as B
from tallyfold.operators.ordered import segmented_lag
from tallyfold.plans.quote_jobs import max_price_text
from tallyfold.plans.workspace import fresh_path, materialize, stored
from tallyfold.sources.quotes import dedupe_lines, invalid_lines, tagged_lines, valid_line_fields, validate
from tallyfold.sources.sinks import read_lines, write_key_values
from tallyfold.sources.tables import read_table, table_path

VERSION = ("source_file", "file_time")
LINE_COLUMNS = ("source_file", "file_time", "line_no")
# Lines per segment when ordering lines within one (possibly very large) file version.
LINE_SEGMENT = 100_000


def quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's raw quote lines."""
    return read_table(spark, tables_dir, "quote_lines")


def quarantine(lines: DataFrame, root: str) -> DataFrame:
    """Validate once and write a quarantine table and a clean lines table under ``root``.

    One pass writes Parquet partitioned by status: ``root/status=quarantine``
    holds invalid lines with their reason, ``root/status=clean`` the valid
    lines. The returned frame reads them back with ``valid`` and ``reason``.
    """
    tagged = validate(lines)
    status = F.when(F.col("valid"), F.lit("clean")).otherwise(F.lit("quarantine")).alias("status")
    tagged.select(*VERSION, "line_no", "line", "reason", status).write.mode("errorifexists").partitionBy(
        "status").parquet(root)
    return lines.sparkSession.read.parquet(root).select(*VERSION, "line_no", (F.col("status") == F.lit("clean")).alias("valid"), "reason")


def validate_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag every raw line valid or with its first failing check; quarantine the invalid ones."""
    return quarantine(quote_lines(spark, tables_dir), fresh_path(spark, "validated-lines"))


def quote_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per file version and outcome ('ok' or the first failing check)."""
    tagged = validate(quote_lines(spark, tables_dir))
    return tagged.groupBy(*VERSION, F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"))


def dedupe_quote_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line of each landed file version once."""
    return dedupe_lines(quote_lines(spark, tables_dir)).select(*VERSION, "line_no", "line")


def extract_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three long one-minute bars per valid line, with lineage."""
    return B.extract_bars(quote_lines(spark, tables_dir))


def current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per instrument and minute; the latest landed file version wins."""
    return B.current_bars(quote_lines(spark, tables_dir))


def stored_current_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current bars, computed once, for jobs that read them in more than one branch."""
    return stored(current_bars(spark, tables_dir), "current-bars")


def merge_bars_table(spark: SparkSession, table_path: str | None, lines: DataFrame, out: str) -> DataFrame:
    """Merge the bars of ``lines``, one or many file versions, into the bars table at ``table_path``.

    The merged table is written to ``out``, a new folder, so readers of the
    old one aren't disturbed. ``None`` stands for an empty table.
    """
    new = B.extract_bars(lines, dedupe=False)
    merged = B.winning_bars(new) if table_path is None else B.merge_bars(spark.read.parquet(table_path), new)
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def _in_two_deliveries(lines: DataFrame) -> list[DataFrame]:
    """About half of the file versions, then all of them: the second delivery repeats the first."""
    return [lines.where(F.pmod(F.xxhash64(*VERSION), F.lit(2)) == 0), lines]


def upsert_bars(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep a stored table of current bars up to date by merging file versions as they are delivered.

    Half of the file versions arrive first, then all of them, so many are
    merged twice, which changes nothing.
    """
    first, every = _in_two_deliveries(quote_lines(spark, tables_dir))
    before = fresh_path(spark, "bars")
    merge_bars_table(spark, None, first, before)
    return merge_bars_table(spark, before, every, out or fresh_path(spark, "bars")).drop("line_no")


def valid_highs(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``symbol, year, high`` of EURUSD and EURGBP from valid lines, each block on its own date.

    The year is the four digits before the date's first dot.
    """
    recs = []
    for symbol in ("EURUSD", "EURGBP"):
        base = q.SYMBOLS.index(symbol) * q.BLOCK_WIDTH
        recs.append(F.struct(F.lit(symbol).alias("symbol"),
                             F.substring_index(q.field(F.col("fields"), base), ".", 1).alias("year"),
                             q.field(F.col("fields"), base + 3).cast("double").alias("high")))
    return valid_line_fields(lines, keep).select(*keep, F.inline(F.array(*recs)))


def yearly_max_high_valid_from_lines(lines: DataFrame) -> DataFrame:
    """``key, max_price`` in key order over valid lines only (EURUSD and EURGBP)."""
    peaks = valid_highs(lines).groupBy("symbol", "year").agg(F.max("high").alias("max_price"))
    return peaks.select(F.concat_ws("_", "symbol", "year").alias("key"), "max_price")


def yearly_max_high_valid(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Strict yearly maximum high made to run on dirty feeds: invalid lines are quarantined.

    Writes ``key<TAB>{maxPrice=...}`` lines in key order to ``out``, replacing
    an earlier report there.
    """
    lines = quote_lines(spark, tables_dir)
    invalid_lines(lines).write.mode("errorifexists").parquet(fresh_path(spark, "quarantine"))
    return _write_high_report(yearly_max_high_valid_from_lines(lines), out or fresh_path(spark, "yearly-max-high-valid"), tables_dir)


def _write_high_report(result: DataFrame, out: str, tables_dir: str) -> DataFrame:
    """Write ``key, max_price`` rows computed from the folder's quote lines as a report in key order; return them."""
    result = materialize(result).orderBy("key")
    write_key_values(result, out, "key", max_price_text(), inputs=[table_path(tables_dir, "quote_lines")])
    return result


def merge_yearly_maxima(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert ``key, max_price`` rows: new keys are inserted, existing keys keep the larger price."""
    rows = incoming if stored is None else stored.unionByName(incoming)
    return rows.groupBy("key").agg(F.max("max_price").alias("max_price"))


def merge_yearly_max_high(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Keep a stored table of yearly maximum highs up to date by merging file versions as they are delivered.

    Half of the file versions arrive first, then all of them; merging is a
    per-key maximum, so order and repeats do not matter. Invalid lines are
    quarantined with their reason.
    """
    table = None
    for delivery in _in_two_deliveries(quote_lines(spark, tables_dir)):
        target = fresh_path(spark, "yearly-max-high-table") if table is None or out is None else out
        merge_yearly_maxima(table, yearly_max_high_valid_from_lines(delivery)).write.mode("errorifexists").parquet(target)
        table = spark.read.parquet(target)
    invalid_lines(delivery).write.mode("errorifexists").parquet(fresh_path(spark, "quarantine"))
    return table


def bar_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars whose fields contradict each other, with the broken rules."""
    return B.consistency_problems(current_bars(spark, tables_dir))


def bar_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes delivered with different values by different lines or file versions."""
    return B.bar_conflicts(B.extract_bars(quote_lines(spark, tables_dir)))


def misaligned_blocks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per EURUSD year: valid lines, and how many have EURUSD/EURGBP blocks on other dates or years."""
    valid = valid_line_fields(quote_lines(spark, tables_dir), LINE_COLUMNS)
    d0, d7 = q.field(F.col("fields"), 0), q.field(F.col("fields"), 7)
    dates = dedupe_lines(valid.select(*LINE_COLUMNS, d0.alias("d0"), d7.alias("d7")))
    return dates.groupBy(F.substring("d0", 1, 4).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("d0") != F.col("d7"), 1)).alias("date_mismatch"),
        F.count(F.when(F.substring("d0", 1, 4) != F.substring("d7", 1, 4), 1)).alias("year_mismatch"),
    )


def quote_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file version: lines, valid lines, bar span, landing delay and out-of-order lines.

    Each line is reduced to its key and bar time in the only scan. Line order
    within a version is followed in segments of line numbers, so one very
    large file is spread over many tasks.
    """
    fields = F.col("_fields")
    time = F.when(F.col("reason").isNull(), bar_timestamp(q.field(fields, 0), q.field(fields, 1)))
    lines = tagged_lines(quote_lines(spark, tables_dir)).select(*LINE_COLUMNS, time.alias("bt"))
    lines = stored(dedupe_lines(lines), "bar-times")
    valid = lines.where("bt is not null")
    counts = lines.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("lines"))
    prev = segmented_lag(valid, list(VERSION), F.floor(F.col("line_no") / LINE_SEGMENT), "line_no", ["bt"])
    late = prev.groupBy(*VERSION).agg(
        F.count(F.lit(1)).alias("valid_lines"),
        F.min("bt").alias("first_bar"),
        F.max("bt").alias("last_bar"),
        F.count(F.when(F.col("bt") < F.col("prev_bt"), 1)).alias("out_of_order"),
    )
    lateness = F.floor((ltz_epoch_seconds(F.col("file_time")) - ntz_epoch_seconds(F.col("last_bar"))) / 60)
    return counts.join(late, list(VERSION), "left").select(
        *VERSION, "lines", F.coalesce("valid_lines", F.lit(0)).cast("bigint").alias("valid_lines"), "first_bar",
        "last_bar", lateness.cast("bigint").alias("lateness_minutes"),
        F.coalesce("out_of_order", F.lit(0)).cast("bigint").alias("out_of_order"))


def sink_key_value(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the valid-lines yearly high report and read back its lines, ``key<TAB>{maxPrice=...}``."""
    out = out or fresh_path(spark, "key-value-report")
    _write_high_report(yearly_max_high_valid_from_lines(quote_lines(spark, tables_dir)), out, tables_dir)
    return read_lines(spark, out)
