"""Toxicity scores from a factorization machine over hashed terms.

Every term has a weight of its own and a short vector. The products of the
vectors of the terms in a text add a weight for each pair of them, so that two
words can count together more, or less, than each does alone. Terms are the
words of a text and their beginnings, which brings inflected forms together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.samples import crc_fold, sample_by_label
from tallyfold.llm.words import hash_words, text_bytes
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

BUCKET_BITS = 18
# Lengths of the word beginnings that are terms, in bytes.
BEGINNINGS = (4, 6)
# Words that are turned into terms at once, which bounds memory for very long texts.
PIECE_WORDS = 1 << 18
# Sampled texts a term must be in, and its chi-squared against the labels (one degree of freedom).
LEAST_TEXTS = 4
LEAST_SURPRISE = 20
# Frequent terms of which every pair is tried, the texts that must hold both, and the pair's chi-squared.
PAIRED_TERMS = 2_048
LEAST_JOINT_TEXTS = 20
LEAST_JOINT_SURPRISE = 60
# Texts of each label that the sample has at least, or all there are.
LEAST_ROWS = 1_000
# Share of the training's weight that texts with label 1 have at least.
LEAST_WEIGHT = 0.1
# Gradient steps that a small sample gets at least.
LEAST_STEPS = 600
_EDGES = b".,;:!?\"'()[]{}*#%&$|<>-_"


def terms(text: bytes) -> np.ndarray:
    """The distinct buckets of a text's terms, in order."""
    words = text.lower().split()
    found = [np.empty(0, np.uint64)]
    for start in range(0, len(words), PIECE_WORDS):
        piece = list({w.strip(_EDGES) for w in words[start : start + PIECE_WORDS]})
        keys = [piece, *({w[:n] + b"-" for w in piece if len(w) > n} for n in BEGINNINGS)]
        found += [np.unique(hash_words(list(k)) >> np.uint64(64 - BUCKET_BITS)) for k in keys]
    return np.unique(np.concatenate(found)).astype(np.int64)


@dataclass(frozen=True)
class FactorizationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, used: np.ndarray) -> float:
        """Probability of the label for a text with these terms."""
        vectors = self.vectors[used]
        pairs = (vectors.sum(axis=0) ** 2 - (vectors**2).sum(axis=0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[used].sum() + pairs))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(
    texts: DataFrame, labels: DataFrame, sample_rows: int = 12_000, factors: int = 4, epochs: int = 12, seed: int = 3
) -> FactorizationMachine:
    """Train on about ``sample_rows`` of the labels ``doc, label`` (0 or 1; null ones are left out).

    ``texts`` has ``doc, text``. Only the terms' buckets of the sampled texts
    are collected. Only terms that are clearly more or less frequent in texts
    with label 1, alone or together with another one, get a weight, so that the
    many neutral terms of a long text don't drown the telling ones. Where label 1
    is rare, more of its texts are sampled and they count more, so scores are
    what they would be if at least a tenth of all texts had it. Without any
    labelled text all scores are a half.
    """
    sample = stored(sample_by_label(labels.where("label in (0, 1)"), "doc", "label", sample_rows, LEAST_ROWS), "sampled-labels")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            used = [terms(value or b"").astype(np.int32) for value in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1).cast(pa.int32()), pa.array(used, pa.list_(pa.int32()))],
                names=["doc", "label", "used"],
            )

    kind = labels.schema["doc"].dataType.simpleString()
    joined = texts.join(F.broadcast(sample), "doc").select("doc", "label", "text")
    data = joined.mapInArrow(cut, f"doc {kind}, label int, used array<int>").toArrow().sort_by("doc")
    if not data.num_rows:
        return FactorizationMachine(0.0, np.zeros(1 << BUCKET_BITS, np.float32), np.zeros((1 << BUCKET_BITS, factors), np.float32))
    wanted = data["label"].to_numpy().astype(np.float32)
    lists = data["used"].combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
    docs = np.repeat(np.arange(len(wanted)), np.diff(np.r_[0, ends]))
    frequency = np.bincount(flat, minlength=1 << BUCKET_BITS)
    share = wanted.mean()
    positive = np.bincount(flat[wanted[docs] == 1], minlength=1 << BUCKET_BITS)
    surprise = (positive - share * frequency) ** 2 / np.maximum(share * (1 - share) * frequency, 1e-9)
    telling = (frequency >= LEAST_TEXTS) & (surprise >= LEAST_SURPRISE)
    telling[_joint_terms(docs, flat, wanted, frequency, positive)] = True
    columns = np.flatnonzero(telling)
    place = np.full(1 << BUCKET_BITS, -1)
    place[columns] = np.arange(len(columns))
    kept = place[flat] >= 0
    machine = _train(docs[kept], place[flat][kept], wanted, len(columns), factors, epochs, seed)
    weights, vectors = np.zeros(1 << BUCKET_BITS, np.float32), np.zeros((1 << BUCKET_BITS, factors), np.float32)
    weights[columns], vectors[columns] = machine[1], machine[2]
    return FactorizationMachine(machine[0], weights, vectors)


def _joint_terms(docs: np.ndarray, flat: np.ndarray, wanted: np.ndarray, frequency: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Terms of the pairs that say something about the label which neither of their terms does.

    For every two of the most frequent terms, the share of label 1 in the
    texts with both is compared with the shares in the texts with either.
    """
    often = np.argsort(-frequency, kind="stable")[:PAIRED_TERMS]
    often = often[frequency[often] >= LEAST_JOINT_TEXTS]
    place = np.full(len(frequency), -1)
    place[often] = np.arange(len(often))
    kept = place[flat] >= 0
    rows, columns = docs[kept], place[flat][kept]
    both, ones = np.zeros((2, len(often), len(often)), np.float32)
    for start in range(0, len(wanted), 1_024):
        low, high = np.searchsorted(rows, [start, start + 1_024])
        block = np.zeros((min(1_024, len(wanted) - start), len(often)), np.float32)
        block[rows[low:high] - start, columns[low:high]] = 1
        both += block.T @ block
        toxic = block[wanted[start : start + 1_024] == 1]
        ones += toxic.T @ toxic
    found = np.zeros(len(often), bool)
    share = np.clip(positive[often] / np.maximum(frequency[often], 1), 1e-3, 1 - 1e-3).astype(np.float32)
    for i in range(len(often)):
        apart = np.minimum(*((ones[i] - s * both[i]) ** 2 / (s * (1 - s)) for s in (share[i], share)))
        joint = (both[i] >= LEAST_JOINT_TEXTS) & (apart >= LEAST_JOINT_SURPRISE * both[i])
        joint[i] = False
        found |= joint
        found[i] |= joint.any()
    return often[found]


def _train(
    docs: np.ndarray, used: np.ndarray, wanted: np.ndarray, terms_count: int, factors: int, epochs: int, seed: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Gradient steps with a rate for each term (Adagrad) over batches of 256 texts."""
    rng = np.random.default_rng(seed)
    weights, vectors = np.zeros(terms_count), rng.normal(0, 0.01, (terms_count, factors))
    share = np.clip(wanted.mean(), 1 / len(wanted), 1 - 1e-3)
    heavier = max(1.0, LEAST_WEIGHT / (1 - LEAST_WEIGHT) * (1 - share) / share)
    bias = float(np.log(heavier * share / (1 - share)))
    seen_w, seen_v = np.full(terms_count, 1e-3), np.full((terms_count, factors), 1e-3)
    starts = np.searchsorted(docs, np.arange(len(wanted) + 1))
    for _ in range(max(epochs, LEAST_STEPS * 256 // len(wanted))):
        order = rng.permutation(len(wanted))
        for first in range(0, len(order), 256):
            batch = order[first : first + 256]
            lengths = starts[batch + 1] - starts[batch]
            row = np.repeat(np.arange(len(batch)), lengths)
            at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(starts[batch], lengths)
            column = used[at]
            own = vectors[column]
            sums = np.stack([np.bincount(row, own[:, f], len(batch)) for f in range(factors)], axis=1)
            squares = np.bincount(row, (own**2).sum(axis=1), len(batch))
            logit = bias + np.bincount(row, weights[column], len(batch)) + ((sums**2).sum(axis=1) - squares) / 2
            error = (_sigmoid(logit) - wanted[batch]) * np.where(wanted[batch] == 1, heavier, 1) / len(batch)
            bias -= 0.5 * float(error.sum())
            slope = np.bincount(column, error[row], terms_count)
            touched = np.unique(column)
            slope = slope[touched] + 1e-6 * weights[touched]
            seen_w[touched] += slope**2
            weights[touched] -= 0.1 * slope / np.sqrt(seen_w[touched])
            pull = error[row][:, None] * (sums[row] - own)
            for f in range(factors):
                step = np.bincount(column, pull[:, f], terms_count)[touched] + 1e-5 * vectors[touched, f]
                seen_v[touched, f] += step**2
                vectors[touched, f] -= 0.01 * step / np.sqrt(seen_v[touched, f])
    return bias, weights, vectors


def score_texts(docs: DataFrame, machine: FactorizationMachine, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score`` for each row of ``docs``; null and empty texts get the score of a text without terms."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [machine.score(terms(value or b"")) for value in text_bytes(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=[doc_id, "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the labels of those that aren't held out (one in five is)."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(crc_fold("doc_id", 5) != 0)
    machine = fit(
        docs.select(F.col("doc_id").alias("doc"), "text"),
        labels.select(F.col("doc_id").alias("doc"), F.col("toxic").alias("label")),
    )
    return score_texts(docs, machine).select(
        "doc_id",
        (crc_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
