"""Quality rules whose cutoffs come with a guarantee.

Each rule compares one measure of a text with a cutoff. Labelled texts decide
for every stratum (here: language) which rules apply, such that the share of
good texts they reject together is limited: its exact binomial upper bound
must stay within the allowed share.

Many tests are made, and all must hold together. The bad texts alone decide
which rules and cutoffs are tried and in which order. So each stratum's tests
on its good texts are a sequence fixed beforehand, which ends at the first
failure and needs no correction of its own; the risk is divided by the number
of strata. A stratum with too few labels to prove anything rejects nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.words import hash_words, text_bytes, windows
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
REPEAT_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper"]


def measure(text: bytes | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for a null one."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    count = lambda chars: len(text) - len(text.translate(None, chars))
    return (
        len(words),
        len(text.translate(None, WHITE).decode("utf-8", "replace")),
        count(SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        count(UPPER),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found more than once in the text."""
    found = windows(hash_words(words), REPEAT_WINDOW)
    if len(found) < 2:
        return 0
    _, which, times = np.unique(found, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(times[which] > 1)
    edges[starts] += 1
    edges[starts + REPEAT_WINDOW] -= 1
    return int((np.cumsum(edges) > 0).sum())


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and the ``MEASURES`` of each row's whole text."""

    def measure_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(value) for value in text_bytes(batch.column(1))]
            columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[doc_id, *MEASURES])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        measure_all, f"`{doc_id}` {kind}, " + ", ".join(f"{m} bigint" for m in MEASURES)
    )


@dataclass(frozen=True)
class Rule:
    """Rejects texts whose ``value`` (SQL over the measures) is over the cutoff."""

    name: str
    value: str
    cutoffs: tuple[float, ...]


RULES = (
    Rule("symbols", "n_symbols / greatest(word_chars, 1)", (0.005, 0.01, 0.02, 0.04, 0.08, 0.16)),
    Rule("capitals", "n_upper / greatest(word_chars, 1)", (0.1, 0.2, 0.3, 0.4, 0.5, 0.6)),
    Rule("repeated_words", "n_repeat_words / greatest(n_words, 1)", (0.02, 0.05, 0.1, 0.15)),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", (0.1, 0.2, 0.3, 0.5)),
)


def upper_bound(rejected: int, total: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper confidence bound of a share, wrong with probability ``risk`` at most."""
    if rejected >= total:
        return 1.0
    terms = [lgamma(total + 1) - lgamma(k + 1) - lgamma(total - k + 1) for k in range(rejected + 1)]
    low, high = rejected / total, 1.0
    for _ in range(50):
        share = (low + high) / 2
        if share in (0.0, 1.0):
            break
        at_most = sum(exp(t + k * log(share) + (total - k) * log1p(-share)) for k, t in enumerate(terms))
        low, high = (share, high) if at_most > risk else (low, share)
    return high


def _sequence(bad: Row, rules: tuple[Rule, ...], least_caught: float) -> list[tuple[str, float]]:
    """The rules worth trying on a stratum with a cutoff for each, those that catch most bad texts first."""
    found = []
    for n, rule in enumerate(rules):
        caught = [bad[f"r{n}_{i}"] for i in range(len(rule.cutoffs))]
        if max(caught) >= max(1, least_caught * bad["total"]):
            enough = [i for i, c in enumerate(caught) if c >= 0.9 * max(caught)]
            mildest = max(enough, key=lambda i: rule.cutoffs[i])
            found.append((caught[mildest], rule.name, rule.cutoffs[mildest]))
    return [(name, cutoff) for _, name, cutoff in sorted(found, key=lambda f: (-f[0], f[1]))]


def choose_cutoffs(
    labelled: DataFrame,
    rules: tuple[Rule, ...] = RULES,
    most_rejected: float = 0.01,
    risk: float = 0.05,
    least_caught: float = 0.05,
) -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule from rows ``stratum, good`` (boolean) with the measures.

    All rules together reject at most ``most_rejected`` of the good texts of
    each stratum, with probability ``1 - risk`` for all strata at once. A rule
    is tried where it catches at least ``least_caught`` of the bad texts, with
    the mildest cutoff that catches nearly as many as the strictest. Only
    counts leave the cluster.
    """
    over = [
        F.count_if(F.expr(f"({rule.value}) > {cutoff}D")).alias(f"r{n}_{i}")
        for n, rule in enumerate(rules)
        for i, cutoff in enumerate(rule.cutoffs)
    ]
    bad = labelled.where("not good").groupBy("stratum").agg(F.count("*").alias("total"), *over).collect()
    sequences = {row["stratum"]: _sequence(row, rules, least_caught) for row in bad}
    steps = [{s: dict(tried[: n + 1]) for s, tried in sequences.items()} for n in range(len(rules))]
    rejected = [F.count_if(rejected_by(step, "stratum", rules)).alias(f"s{n}") for n, step in enumerate(steps)]
    good = labelled.where("good").groupBy("stratum").agg(F.count("*").alias("total"), *rejected).collect()
    chosen: dict[str, dict[str, float]] = {row["stratum"]: {} for row in good}
    for row in good:
        for n, (name, cutoff) in enumerate(sequences.get(row["stratum"], [])):
            if upper_bound(row[f"s{n}"], row["total"], risk / len(good)) > most_rejected:
                break
            chosen[row["stratum"]][name] = cutoff
    return chosen


def rejected_by(cutoffs: dict[str, dict[str, float]], stratum: str, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a row of measures breaks a rule of its stratum; false where no cutoff was proven."""
    broken = F.lit(False)
    for name, chosen in cutoffs.items():
        for rule in rules:
            if rule.name in chosen:
                broken = broken | ((F.col(stratum) == name) & F.expr(f"({rule.value}) > {chosen[rule.name]}D"))
    return F.coalesce(broken, F.lit(False))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether it is kept.

    Texts of fewer than ten words, and those of which over a fifth is
    repeated, fail whatever the labels say.
    """
    docs = read_table(spark, tables_dir, "documents")
    strata = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"))
    rows = stored(measured(docs), "measures").join(strata, "doc_id")
    rows = rows.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    labels = read_table(spark, tables_dir, "labels").where("quality in (0, 1)")
    labelled = rows.where("not base_failed").join(labels.select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    kept = ~F.col("base_failed") & ~rejected_by(choose_cutoffs(labelled), "stratum")
    return rows.select("doc_id", *MEASURES[:5], "base_failed", kept.alias("kept"))
