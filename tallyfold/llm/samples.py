"""Bounded samples of labelled rows, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLICES = 1_000_000


def crc_fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``folds``: which rows to hold out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` of the rows, chosen by a hash of ``key``; all of them if there are fewer.

    The same rows are chosen on every run, whatever the partitioning.
    """
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SLICES)) < int(_SLICES * most / count) + 1)


def sample_by_label(rows: DataFrame, key: str, label: str, most: int, least: int) -> DataFrame:
    """About ``most`` of the rows, and of each label about ``least`` or all it has, whatever its share.

    That makes about ``most + least * labels`` rows at the utmost. The same
    rows are chosen on every run. Rows with a null label are left out.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    if not counts:
        return rows.where(F.col(label).isNotNull())
    share = most / sum(counts.values())
    limits = [F.lit(x) for name, n in counts.items() for x in (name, int(_SLICES * min(1.0, max(share, least / n))) + 1)]
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SLICES)) < F.create_map(*limits)[F.col(label)])
