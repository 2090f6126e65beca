"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords (runs of two to four
characters that don't span a gap between words), hashed to a fixed table, and
a linear softmax layer on top gives the languages. Both are trained together
by stochastic gradient descent on a bounded sample. Confidences are calibrated
on a part of the sample that isn't trained on, which also sets the confidence
below which a text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.samples import crc_fold, sample_by_label
from tallyfold.llm.words import text_bytes
from tallyfold.sources.tables import read_table

UNKNOWN = "und"
BUCKET_BITS = 16
LENGTHS = (2, 3, 4)
# Rows of each language that the training sample has at least, or all if there are fewer.
LEAST_ROWS = 50
# Characters that are turned into subwords at once, which bounds memory for very long texts.
PIECE_CHARS = 1 << 19
_LETTER = re.compile(r"[^\W\d_]")
_STEP = np.uint32(0x9E3779B1)


def subwords(text: str) -> Iterator[np.ndarray]:
    """The bucket of each subword of a text, piece by piece."""
    for start in range(0, len(text), PIECE_CHARS):
        piece = " " * (start == 0) + text[start : start + PIECE_CHARS + LENGTHS[-1] - 1].lower() + " "
        chars = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        gap = (chars == 32) | ((chars >= 9) & (chars <= 13))
        chars = np.where(gap, np.uint32(32), chars)
        hashed = chars.copy()
        inner_gap = np.zeros(len(chars), bool)
        for length in range(2, LENGTHS[-1] + 1):
            hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * _STEP + chars[length - 1 :]
            if length > 2:
                inner_gap = inner_gap[:-1] | gap[length - 2 : len(gap) - 1]
            else:
                inner_gap = inner_gap[:-1]
            if length in LENGTHS:
                yield ((hashed * _STEP) >> np.uint32(32 - BUCKET_BITS))[~inner_gap]


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's contribution to the logit of each language."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, calibrated confidence, and whether that suffices."""
        if not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0, False
        total, count = np.zeros(len(self.languages)), 0
        for buckets in subwords(text):
            total += self.table[buckets].sum(axis=0, dtype=np.float64)
            count += len(buckets)
        chances = _softmax((total / max(count, 1) + self.bias) / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least_confidence)


def _softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit(texts: DataFrame, sample_rows: int = 3_000, dimensions: int = 16, epochs: int = 12, seed: int = 7) -> LanguageModel:
    """Train on about ``sample_rows`` of the rows ``doc, text, lang``; null texts and languages are left out.

    Rare languages add up to ``LEAST_ROWS`` rows each, so that they are learnt too.
    Without any such row, the model finds no text's language.

    What reaches the session's own process is bounded: a table of bucket
    counts for each sampled text, never larger than the number of buckets.
    """
    rows = sample_by_label(texts.where("lang is not null and text is not null"), "doc", "lang", sample_rows, LEAST_ROWS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, value in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1))):
                counts = np.zeros(1 << BUCKET_BITS, np.int64)
                for buckets in subwords(value.decode("utf-8", "replace")):
                    counts += np.bincount(buckets, minlength=len(counts))
                used = np.flatnonzero(counts)
                share = (counts[used] / max(1, counts.sum())).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([used.astype(np.int32)]), pa.array([share])], names=["lang", "used", "share"]
                )

    data = rows.orderBy("doc").select("lang", "text").mapInArrow(count, "lang string, used array<int>, share array<float>").toArrow()
    if not data.num_rows:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0), 1.0, 0.0)
    known = data["lang"].to_pylist()
    languages = tuple(sorted(set(known)))
    inputs = [(used.values.to_numpy(), share.values.to_numpy()) for used, share in zip(data["used"], data["share"])]
    wanted = np.array([languages.index(lang) for lang in known])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(inputs))
    held, trained = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    layer += rng.normal(0, 0.1, layer.shape)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(trained):
            used, share = inputs[i]
            average = share @ embedding[used]
            error = _softmax(average @ layer + bias)
            error[wanted[i]] -= 1
            slope = layer @ error
            layer -= rate * np.outer(average, error)
            bias -= 0.1 * rate * error
            embedding[used] -= 20 * rate * share[:, None] * slope
    table = embedding @ layer
    checked = held if len(held) >= 20 else order
    logits = np.array([inputs[i][1] @ table[inputs[i][0]] + bias for i in checked])
    temperature, least = _calibrate(logits, wanted[checked])
    return LanguageModel(languages, table.astype(np.float32), bias, temperature, least)


def _calibrate(logits: np.ndarray, wanted: np.ndarray, lost: float = 0.001) -> tuple[float, float]:
    """The temperature with the smallest loss, and a confidence that right predictions hardly ever miss.

    The lowest ``lost`` share of the right predictions' confidences is the
    limit, but a text is never rejected when its language has most of the weight.
    """
    rows = np.arange(len(wanted))
    losses = {t: -np.log(_softmax(logits / t)[rows, wanted] + 1e-12).mean() for t in np.geomspace(0.25, 8, 26)}
    temperature = float(min(losses, key=losses.get))
    chances = _softmax(logits / temperature)
    right = chances.max(axis=1)[chances.argmax(axis=1) == wanted]
    return temperature, float(min(0.5, np.quantile(right, lost))) if len(right) else 0.0


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for each row of ``docs``.

    A null text and one without letters is ``und``, with score 0, and not
    accepted. Whole texts are read; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict((value or b"").decode("utf-8", "replace")) for value in text_bytes(batch.column(1))]
            columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[doc_id, "lang_pred", "score", "accepted"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        predict, f"`{doc_id}` {kind}, lang_pred string, score double, accepted boolean"
    )


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    """A model from the documents that aren't held out (one in four is)."""
    known = docs.where(crc_fold("doc_id", 4) != 2)
    return fit(known.select(F.col("doc_id").alias("doc"), "text", "lang"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return identify(docs, fit_on_documents(docs)).select(
        "doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted"
    )
