"""Grouping spelling variants: words that are one edit apart, and the common form that a rare one goes with.

The vocabulary is a minimised finite-state acceptor. Composed with a transducer
that makes exactly one edit, and with the acceptor again, it accepts just the
pairs of words that are one inserted, deleted or replaced character apart. The
composition is enumerated separately for each initial state: words that are one
edit apart share their first half or their last half, so they leave the start
of the acceptor, or that of the reversed words, by the same path. Each task
gets the words behind some of these states.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.plans.workspace import stored

# Letters A to Z and those of the Latin-1 range.
WORD = r"([A-Za-zÀ-ÿ]+)"
FINAL = 0
# Pairs that a task hands over at once.
PAIRS_PER_BATCH = 20_000


class Acceptor:
    """A minimal deterministic acceptor of words that are added in ascending order.

    ``arcs[state]`` leads from each character to the next state. States with
    equal arcs are one state. All words added from one start are of one length,
    so :data:`FINAL` is the only accepting state.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, int]] = [{}]
        self.known: dict[tuple, int] = {}

    def start(self, words: list[str]) -> int | None:
        """The state from which exactly these words (sorted, distinct, of one length) are accepted."""
        if not words:
            return None
        path: list[dict[str, int]] = [{}]
        last = ""
        for word in words:
            same = 0
            while same < len(last) and last[same] == word[same]:
                same += 1
            self._close(path, last, same)
            path += [{} for _ in word[same:]]
            last = word
        self._close(path, last, 0)
        return self._state(path[0])

    def _close(self, path: list[dict[str, int]], word: str, depth: int) -> None:
        """Settle the states behind the first ``depth`` characters of the path's word."""
        while len(path) > depth + 1:
            arcs = path.pop()
            path[-1][word[len(path) - 1]] = self._state(arcs)

    def _state(self, arcs: dict[str, int]) -> int:
        if not arcs:
            return FINAL
        state = self.known.setdefault(tuple(arcs.items()), len(self.arcs))
        if state == len(self.arcs):
            self.arcs.append(arcs)
        return state

    def common(self, one: int, other: int) -> Iterator[str]:
        """The words that are accepted from both states."""
        todo = [(one, other, "")]
        while todo:
            one, other, head = todo.pop()
            if one == FINAL and other == FINAL:
                yield head
            arcs, others = self.arcs[one], self.arcs[other]
            todo += [(arcs[c], others[c], head + c) for c in arcs if c in others]

    def one_edit(self, longer: int | None, shorter: int | None) -> Iterator[tuple[str, str]]:
        """Pairs of words from ``longer`` with one character replaced, and from ``longer`` and ``shorter`` with one deleted.

        Follows the composed machine: both words take the same arcs up to the
        edit, which comes where they first differ, and again behind it.
        """
        todo: list[tuple[int, int | None, str]] = [] if longer is None else [(longer, shorter, "")]
        while todo:
            state, partner, head = todo.pop()
            arcs = self.arcs[state]
            left = list(arcs)
            for i, c in enumerate(left):
                for d in left[i + 1 :]:
                    yield from ((head + c + tail, head + d + tail) for tail in self.common(arcs[c], arcs[d]))
                if partner is not None:
                    yield from ((head + c + tail, head + tail) for tail in self.common(arcs[c], partner) if tail[:1] != c)
                todo.append((arcs[c], None if partner is None else self.arcs[partner].get(c), head + c))


def word_counts(docs: DataFrame, text: str = "text", least_chars: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough; only A to Z are lower-cased."""
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(1))).alias("run"))
    lowered = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = runs.where(F.length("run") >= least_chars).groupBy(lowered.alias("word")).agg(F.count("*").alias("n"))
    return words.where(F.col("n") >= least_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the rows ``word, n`` that are one edit apart, in both directions.

    A word of ``size`` characters meets others of its size and of one more or
    less. Where a pair's longer word has ``size`` characters, the two share the
    first ``size / 2`` characters or as many as are left at the end.
    """
    sizes = words.select("word", "n", F.explode(F.expr("array(length(word), length(word) + 1)")).alias("size"))
    ends = F.expr("array(struct(false as backward, word as path), struct(true as backward, reverse(word) as path))")
    placed = sizes.select("n", "size", F.inline(ends))
    half = F.expr("if(backward, size - cast(size / 2 as int), cast(size / 2 as int))")
    placed = placed.select("size", "backward", F.substring("path", F.lit(1), half).alias("shared"), "path", "n")
    # Spread by the initial state; sorted, so that a task sees the words of one state together.
    dealt = placed.repartition("size", "backward", "shared").sortWithinPartitions("size", "backward", "shared", "path")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[str, str, int]] = []
        for (size, backward, shared), behind in groupby(rows, key=lambda row: row[:3]):
            counts = {path: n for *_, path, n in behind}
            if len(counts) == 1:
                continue
            acceptor = Acceptor()
            longer, shorter = (acceptor.start([p[len(shared) :] for p in counts if len(p) == n]) for n in (size, size - 1))
            for one, other in acceptor.one_edit(longer, shorter):
                one, other = shared + one, shared + other
                n, other_n = counts[one], counts[other]
                if backward:
                    one, other = one[::-1], other[::-1]
                    if one[: size // 2] == other[: size // 2]:
                        continue  # found in the other direction
                found += [(one, other, other_n), (other, one, n)]
                if len(found) >= PAIRS_PER_BATCH:
                    yield _batch(found)
                    found = []
        yield _batch(found)

    return dealt.mapInArrow(pairs, "word string, near string, near_n bigint")


def _batch(found: list[tuple[str, str, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ([], [], [])
    kinds = (pa.string(), pa.string(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "near", "near_n"])


def spelling_variants(
    docs: DataFrame, text: str = "text", least_chars: int = 7, least_count: int = 2, ratio: int = 10
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of all texts.

    Words are runs of Latin letters with ``least_chars`` characters that occur
    ``least_count`` times, ``n`` in all. ``n_near`` other words are one edit
    away. The most frequent of them (ties: the first in code-point order) is
    the word's ``form`` if it occurs ``ratio`` times as often, at least;
    otherwise that is null. ``root`` is where following the forms ends.

    Null and empty texts have no words, repeated rows count again, an empty
    table gives no rows, and other columns are ignored.
    """
    words = stored(word_counts(docs, text, least_chars, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best)
    joined = words.join(near, F.col("word") == F.col("of"), "left")
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    found = stored(
        joined.select(
            "word",
            F.when(frequent, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    return found.join(_roots(found, ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(found: DataFrame, ratio: int) -> DataFrame:
    """``word, root`` of the words with a form.

    Each step doubles how far a word looks ahead. Forms get more frequent by
    ``ratio`` each time, which bounds the number of steps.
    """
    ahead = found.where("form is not null").select("word", F.col("form").alias("root"))
    most = found.agg(F.max("n")).first()[0] or 1
    for _ in range((int(log10(most) / log10(ratio)) + 1).bit_length() if ratio > 1 else 0):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = stored(ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return ahead
