"""Scans of raw quote lines: lenient typed parsing, strict positional reads and validation.

Raw quote lines arrive as rows ``(source_file, line_no, line, file_time)``, or
as plain text files read line by line. A good line has 21 comma-separated
fields: three 7-field blocks for EURUSD, EURGBP and EURCHF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions import quotes as q

# Names of the validation checks, in the order they run.
CHECKS = ("blank", "fields", "date", "time", "number")
LINE_KEY = ("source_file", "file_time", "line_no")


def read_quote_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read quote files as lines (column ``line``); no header, quoting or schema."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).withColumnRenamed("value", "line")


def wide_columns_from_fields(fields: Column) -> list[Column]:
    """The 21 typed columns from a split line: text dates and times, float numbers.

    Field ``i`` fills column ``i``; missing or empty fields are null, unusable
    numbers are null and fields after the 21st are ignored.
    """
    cols = []
    for i, name in enumerate(q.WIDE_COLUMNS):
        raw = F.nullif(q.field(fields, i), F.lit(""))
        kind = q.BLOCK_FIELDS[i % q.BLOCK_WIDTH]
        value = raw if kind in q.TEXT_FIELDS else q.lenient_number(raw, "float")
        cols.append(value.alias(name))
    return cols


def parse_lenient(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Lenient typed scan: one row per line with the 21 wide columns.

    Splits at every comma without quoting. A blank line gives all nulls and a
    header line gives its names as dates and times with null numbers.
    """
    staged = lines.select(*keep, F.split(F.col("line"), ",", -1).alias("_fields"))
    return staged.select(*keep, *wide_columns_from_fields(F.col("_fields")))


def strict_high_records(lines: DataFrame, symbols: Sequence[str] = ("EURUSD", "EURGBP")) -> DataFrame:
    """Strict positional read of ``(symbol, year, price)`` with the high as price.

    Fields are split Java-style (trailing empty fields discarded). For each
    symbol the block's date (year: text before the first dot, a 32-bit
    integer) and high are read; a missing or unparsable field raises an error
    that fails the whole job.
    """
    fields = q.java_split(F.col("line"), ",")
    records = []
    for symbol in symbols:
        block = q.SYMBOLS.index(symbol)
        date_i, high_i = block * q.BLOCK_WIDTH, block * q.BLOCK_WIDTH + 3
        date = q.field(fields, date_i)
        year_text = F.substring_index(date, ".", 1)
        records.append(
            F.struct(
                F.lit(symbol).alias("symbol"),
                q.strict_int(year_text, f"year in field {date_i}").alias("year"),
                q.strict_number(q.field(fields, high_i), f"high in field {high_i}", "double").alias("price"),
            )
        )
    return lines.select(F.inline(F.array(*records)))


DATE = "[0-9]{4}\\.[0-9]{2}\\.[0-9]{2}"
TIME = "([01][0-9]|2[0-3]):[0-5][0-9]"
PRICE = "[0-9]+\\.[0-9]+"
VOLUME = "[0-9]+"


def _all_match(values: list[Column], pattern: str) -> Column:
    """True when every value matches ``pattern``: one regex over the values joined by '|'."""
    joined = F.concat_ws("|", *values)
    return joined.rlike("^" + "\\|".join([pattern] * len(values)) + "\\z")


def real_date(date: Column) -> Column:
    """A well-formed ``yyyy.MM.dd`` text is a real calendar date (checked arithmetically)."""
    y, m, d = (F.substring(date, i, n).cast("int") for i, n in ((1, 4), (6, 2), (9, 2)))
    month_end = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when((m >= 1) & (m <= 12), (d >= 1) & (d <= month_end)).otherwise(F.lit(False))


def _reason_from_fields(fields: Column) -> Column:
    """First failing check of a line split (after trimming spaces, tabs and CRs) into ``fields``.

    'blank': the trimmed line is empty. 'fields': t has 21 comma-separated fields, or 22 whose
    last is empty. 'date': each block's date is ``dddd.dd.dd`` and a real
    calendar date. 'time': each block's time is ``hh:mm`` on a 24-hour clock.
    'number': open, max, min and close are digits, a dot and digits; volume is
    digits only. Each check is one regular expression over the joined fields
    of all three blocks.
    """
    n = F.size(fields)
    fields_ok = (n == q.LINE_FIELDS) | ((n == q.LINE_FIELDS + 1) & (F.element_at(fields, -1) == F.lit("")))
    bases = [b * q.BLOCK_WIDTH for b in range(3)]
    dates = [q.field(fields, b) for b in bases]
    date_ok = _all_match(dates, DATE) & real_date(dates[0]) & real_date(dates[1]) & real_date(dates[2])
    time_ok = _all_match([q.field(fields, b + 1) for b in bases], TIME)
    number_ok = _all_match([q.field(fields, b + i) for b in bases for i in range(2, 6)], PRICE) & _all_match(
        [q.field(fields, b + 6) for b in bases], VOLUME)
    return (
        F.when((n == 1) & (F.element_at(fields, 1) == F.lit("")), F.lit("blank"))
        .when(~fields_ok, F.lit("fields"))
        .when(~date_ok, F.lit("date"))
        .when(~time_ok, F.lit("time"))
        .when(~number_ok, F.lit("number"))
        .otherwise(F.lit(None).cast("string"))
    )


def line_fields(line: Column) -> Column:
    """A quote line split into its fields, as validation reads them."""
    return F.split(F.trim(line, F.lit(" \t\r")), ",", -1)


def validation_reason(line: Column) -> Column:
    """Name of the first failing check of a quote line, or null when it is valid (see :func:`validate`)."""
    return _reason_from_fields(line_fields(line))


def tagged_lines(lines: DataFrame) -> DataFrame:
    """The lines with their split ``_fields`` and ``reason``, null for a valid line."""
    staged = lines.withColumn("_fields", line_fields(F.col("line")))
    return staged.withColumn("reason", _reason_from_fields(F.col("_fields")))


def validate(lines: DataFrame) -> DataFrame:
    """Tag each raw line: ``valid`` and ``reason`` (first failing check, null when valid).

    The split fields are projected once before the checks, so the split is
    not repeated inside each conditional branch.
    """
    return tagged_lines(lines).withColumn("valid", F.col("reason").isNull()).drop("_fields")


def select_lines(lines: DataFrame, valid: bool, columns: Sequence[str]) -> DataFrame:
    """``columns`` (plus ``fields`` and ``reason``) of the valid, or the invalid, lines.

    Selected with a generator over a conditional one-element array rather
    than a filter: a filter on the derived validity would be pushed under
    the projections and re-derive the split inside every branch of the
    check, below any repartitioning of the scan.
    """
    tagged = tagged_lines(lines)
    keep = F.col("reason").isNull() if valid else F.col("reason").isNotNull()
    row = F.struct(*[F.col(c) for c in columns], F.col("_fields").alias("fields"), F.col("reason"))
    return tagged.select(F.inline(F.when(keep, F.array(row))))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line of a file version: repeated listings collapse.

    Rows with equal ``(source_file, file_time, line_no)`` hold the same text,
    so any one of them can be kept. Hash-partitioned on the three columns,
    which spread evenly even when one file holds many lines.
    """
    return lines.dropDuplicates(list(LINE_KEY))


def valid_line_fields(lines: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid lines with their split fields (``fields``), as validation reads them."""
    return select_lines(lines, True, list(columns) if columns is not None else list(lines.columns)).drop("reason")


def invalid_lines(lines: DataFrame, columns: Sequence[str] = ("source_file", "file_time", "line_no", "line")) -> DataFrame:
    """Invalid lines with the name of their first failing check (``reason``)."""
    return select_lines(lines, False, list(columns)).drop("fields")
