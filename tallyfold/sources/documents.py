"""Document scan: whole text files as one normalised text per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.functions.text import normalize_line_endings


def scan_documents(files: DataFrame) -> DataFrame:
    """``(file_id, path, text)`` for every file whose content is not null.

    ``text`` has CRLF and lone CR turned into LF and one final LF removed.
    Empty files stay; copies under other paths stay separate rows.
    """
    return files.where(F.col("content").isNotNull()).select(
        "file_id", "path", normalize_line_endings(F.col("content")).alias("text")
    )


def read_text_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read whole files from storage as ``(file_id, path, content)``.

    One row per file, the id being a stable hash of the path. Spark skips
    zero-byte files and names starting with ``_`` or ``.``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
    return raw.select(F.xxhash64("path").alias("file_id"), "path", "content")
