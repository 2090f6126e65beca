"""Text files of any size, read in parts of bounded size, and the index of their lines.

A part is a range of a file's bytes. It may begin and end anywhere, within a
character or between the two bytes of a line end too: what is looked for are
single ASCII bytes, and each part also sees the byte before and the one after it.
What the earlier parts of a file hold is carried over from one row for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PART_BYTES = 4 << 20
LF, CR, SPACE, TAB = 10, 13, 32, 9


def content_parts(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``file_id, size, start, data`` for each part of the files' ``content``, as UTF-8.

    ``data`` are ``part_bytes`` bytes from ``start`` on, and one more at either end if there is one.
    """
    whole = files.where("content is not null").select("file_id", F.encode("content", "UTF-8").alias("whole"))
    sized = whole.withColumn("size", F.length("whole").cast("bigint")).where("size > 0")
    starts = sized.withColumn("start", F.explode(F.expr(f"sequence(0L, size - 1, {part_bytes}L)")))
    data = f"substring(whole, cast(greatest(start, 1) as int), {part_bytes} + if(start > 0, 2, 1))"
    return starts.select("file_id", "size", "start", F.expr(data).alias("data"))


def file_parts(spark: SparkSession, paths: str | list[str], part_bytes: int = PART_BYTES) -> DataFrame:
    """Parts as in :func:`content_parts`, each read from storage by a task, so that files may have any size.

    The file id is a stable hash of the path. Works for local files and the
    stores that Arrow knows, such as ``hdfs``, ``s3a`` and ``gs``.
    """
    listed = spark.read.format("binaryFile").load(paths).select("path", F.col("length").alias("size")).where("size > 0")
    # Names of stores and of local files as Arrow writes them.
    address = F.regexp_replace(F.regexp_replace("path", "^s3[an]:", "s3:"), "^file:/+", "file:///")
    ranges = listed.select("path", address.alias("address"), "size", F.explode(F.expr(f"sequence(0L, size - 1, {part_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, place = fs.FileSystem.from_uri(row["address"])
            first, end = max(row["start"] - 1, 0), min(row["start"] + part_bytes + 1, row["size"])
            with store.open_input_file(place) as file:
                row["data"] = file.read_at(end - first, first)
            yield pa.RecordBatch.from_pylist([{name: row[name] for name in ("path", "size", "start", "data")}])

    found = ranges.repartition("path", "start").mapInArrow(read, "path string, size bigint, start bigint, data binary")
    return found.select(F.xxhash64("path").alias("file_id"), "size", "start", "data")


def _line_ends(size: int, start: int, data: bytes, part_bytes: int) -> dict[str, object]:
    """Where lines end in a part (``ends``), where the next ones start, and the blanks before these starts.

    A line end belongs to the part that holds its last byte. The last part also
    ends a line that the file leaves open.
    """
    lead = min(start, 1)
    seen = np.frombuffer(data, np.uint8)
    own = seen[lead : lead + part_bytes]
    before = seen[:-1][: len(own)] if lead else np.append(0, own[:-1])
    after = np.append(seen[lead + 1 :], 0)[: len(own)]
    last = np.flatnonzero((own == LF) | ((own == CR) & (after != LF)))
    blanks = np.cumsum((own == SPACE) | (own == TAB))
    ends = start + last - ((own[last] == LF) & (before[last] == CR))
    nexts, counts = start + last + 1, blanks[last]
    if start + len(own) == size and own[-1] not in (LF, CR):
        ends, nexts, counts = np.append(ends, size), np.append(nexts, size), np.append(counts, blanks[-1])
    return {"ends": ends, "nexts": nexts, "blanks": counts, "all_blanks": int(blanks[-1])}


def line_index(parts: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``file_id, line_no, first_byte, bytes, first_token`` for each line of the files that ``parts`` were cut from.

    CRLF, a lone CR and LF end a line; a last one starts no further line, and a
    file of one line end only has none. ``line_no`` counts from 1. ``bytes``
    leaves the line end out. ``first_token`` is the number of spaces, tabs and
    line ends before the line, which is the position of its first token.
    """
    lists = [(name, pa.list_(pa.int64())) for name in ("ends", "nexts", "blanks")]
    kinds = pa.schema([("file_id", pa.int64()), ("size", pa.int64()), ("start", pa.int64()), *lists, ("all_blanks", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            found = _line_ends(row["size"], row["start"], row.pop("data"), part_bytes)
            yield pa.RecordBatch.from_pylist([row | found], schema=kinds)

    schema = "file_id bigint, size bigint, start bigint, ends array<bigint>, nexts array<bigint>, blanks array<bigint>, all_blanks bigint"
    found = parts.select("file_id", "size", "start", "data").mapInArrow(find, schema)
    earlier = Window.partitionBy("file_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = found.select(
        "*",
        F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum("all_blanks").over(earlier), F.lit(0)).alias("blanks_before"),
    )
    # Where the line that a part begins in started, and the blanks before it.
    opened = F.when(F.size("nexts") > 0, F.struct(
        F.element_at("nexts", -1).alias("next"), (F.element_at("blanks", -1) + F.col("blanks_before")).alias("blanks")))
    placed = placed.withColumn("opened", F.last(opened, ignorenulls=True).over(earlier))
    firsts = placed.where(F.size("ends") > 0).select(
        "file_id", "size", "lines_before", "ends", "nexts",
        F.concat(F.array(F.coalesce("opened.next", F.lit(0))), "nexts").alias("starts"),
        F.concat(F.array(F.coalesce("opened.blanks", F.lit(0))), F.transform("blanks", lambda b: b + F.col("blanks_before"))).alias("blanks"))
    lines = firsts.select("file_id", "size", "lines_before", "starts", "blanks", "nexts", F.posexplode("ends").alias("i", "end"))
    lines = lines.select(
        "file_id", "size", (F.col("lines_before") + F.col("i") + 1).alias("line_no"), F.get("starts", "i").alias("first_byte"), "end",
        F.get("nexts", "i").alias("next"), (F.get("blanks", "i") + F.col("lines_before") + F.col("i")).alias("first_token"))
    return lines.where("not (end = 0 and next = size)").select(
        "file_id", "line_no", "first_byte", (F.col("end") - F.col("first_byte")).alias("bytes"), "first_token")
