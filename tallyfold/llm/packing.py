"""Packing documents into training sequences of bounded length.

Bounded-space online packing. Each task keeps a fixed number of open windows.
What is left of a document after its full-length pieces goes into the fullest
window that still has room for it (best fit). When none has, the fullest
window is emitted, topped up with the start of the piece, and the rest of the
piece takes its place. The windows that are open when a task ends are merged
across tasks at the end.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import LongType

from tallyfold.llm.words import text_bytes
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# How the vocabulary's pre-tokenizer splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Longer runs of white space are too much for the fast tokenizer's pattern.
LONGEST_GAP = 50_000
# Sequence numbers a task may use: a task's sequences are numbered from its partition number times this.
SEQUENCES_PER_TASK = 1 << 33
# Unfinished windows that one merging task takes.
WINDOWS_PER_MERGE = 4_096
# Pieces that a task hands over at once.
PIECES_PER_BATCH = 2_000


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

    Merging runs in ``tiktoken``, which gives the same ids several times
    faster. Special tokens that are spelled out in a text become their own
    ids, as they do in ``tokenizers``, which takes over for texts with an
    extremely long gap.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", []) if t.get("special")}
        ranks = {
            bytes(byte_of[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self.encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special
        )

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        return tokenizers.Tokenizer.from_file(self.path)

    def encode(self, text: str) -> np.ndarray:
        if len(text) > LONGEST_GAP and any(len(gap[0]) > LONGEST_GAP for gap in re.finditer(r"\s+", text)):
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, np.int32)
        if any(token in text for token in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.int32)
        return np.array(self.encoding.encode_ordinary(text), np.int32)


class Windows:
    """A fixed number of open windows, filled best-fit."""

    def __init__(self, length: int, most: int, first_id: int) -> None:
        self.length, self.most, self.next_id = length, most, first_id
        self.open: list[tuple[int, int]] = []  # (room left, sequence id), in order
        self.pieces: dict[int, list[tuple]] = {}

    def place(self, doc: int, start: int, ids: np.ndarray, total: int) -> Iterator[tuple[int, list[tuple]]]:
        """Place a piece of at most ``length`` tokens; yields the windows that this fills or closes."""
        at = bisect_left(self.open, (len(ids), -1))
        if at == len(self.open) and len(self.open) == self.most:
            room, window = self.open.pop(0)
            self.pieces[window].append((doc, start, ids[:room], total))
            yield window, self.pieces.pop(window)
            start, ids, at = start + room, ids[room:], len(self.open)
        if at == len(self.open):
            room, window = self.length, self.next_id
            self.next_id += 1
            self.pieces[window] = []
        else:
            room, window = self.open.pop(at)
        self.pieces[window].append((doc, start, ids, total))
        if room == len(ids):
            yield window, self.pieces.pop(window)
        else:
            insort(self.open, (room - len(ids), window))


PIECE_COLUMNS = ["doc", "start", "ids", "doc_tokens", "sequence_id", "offset"]


def _rows(window: int, pieces: list[tuple]) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, total in pieces:
        yield doc, start, ids, total, window, offset
        offset += len(ids)


def _batches(rows: Iterator[tuple], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == PIECES_PER_BATCH:
            yield _batch(held, types)
            held = []
    if held:
        yield _batch(held, types)


def _batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[*PIECE_COLUMNS, "open"])


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 1024,
    open_windows: int = 64,
    end_id: int = 0,
) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``length`` tokens.

    One row for each piece of a document: ``doc_id``, ``start`` (tokens of the
    document before it), ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence. A document is its text's ids followed by
    ``end_id``; a null or empty text is that id alone. Every token is in
    exactly one piece, and the offsets of a sequence have no gaps. Repeated
    rows are packed as often as they occur. Only the last sequence of each
    merging task can be short. Other columns are ignored; an empty table gives no rows.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc {kind}, start bigint, ids array<int>, doc_tokens bigint, sequence_id bigint, offset bigint, open boolean"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(tokenizer_path)
        windows = Windows(length, open_windows, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc, value in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                ids = np.append(tokenizer.encode((value or b"").decode("utf-8", "replace")), np.int32(end_id))
                for start in range(0, len(ids), length):
                    for window in windows.place(doc, start, ids[start : start + length], len(ids)):
                        yield from ((*row, False) for row in _rows(*window))

        types = None
        for batch in batches:
            types = [batch.column(0).type, pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
            yield from _batches(rows(batch), types)
        if types:
            yield from _batches(((*row, True) for w in windows.pieces.items() for row in _rows(*w)), types)

    packed = stored(docs.select(doc_id, text).mapInArrow(fill, schema), "packed")
    merged = _merge_open(packed.where("open"), length)
    return packed.where("not open").drop("open").unionByName(merged).withColumnRenamed("doc", doc_id)


def _merge_open(pieces: DataFrame, length: int) -> DataFrame:
    """Fill the windows left open by all tasks with each other's pieces.

    The tasks' open windows are dealt to merging tasks, each of which gets at
    most a fixed number of them on average and joins them end to end.
    """
    merges = max(1, -(-pieces.select("sequence_id").distinct().count() // WINDOWS_PER_MERGE))

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        window, offset, out = int(rows["sequence_id"].iloc[0]), 0, []
        numbers = iter(rows["sequence_id"].drop_duplicates().iloc[1:].tolist())
        for doc, start, ids, total in zip(rows["doc"], rows["start"], rows["ids"], rows["doc_tokens"]):
            while len(ids):
                if offset == length:
                    window, offset = int(next(numbers)), 0
                piece = ids[: length - offset]
                out.append((doc, start, piece, total, window, offset))
                start, ids, offset = start + len(piece), ids[len(piece) :], offset + len(piece)
        return pd.DataFrame(out, columns=PIECE_COLUMNS)

    dealt = pieces.withColumn("merge", F.expr(f"pmod(xxhash64(sequence_id), {merges})"))
    return dealt.groupBy("merge").applyInPandas(join, pieces.drop("open").schema)


@pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """CRC-32 of each piece's ids as little-endian unsigned 32-bit numbers."""
    return ids.map(lambda piece: zlib.crc32(np.asarray(piece, "<u4").tobytes())).astype("int64")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; each piece with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(read_table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id",
        "start",
        F.size("ids").cast("bigint").alias("length"),
        ids_crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
