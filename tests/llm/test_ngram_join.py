"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import glob
import os
import random

import pytest

from tallyfold.llm.ngram_join import Similarity, linked_documents, near_duplicate_classes
from tallyfold.plans.workspace import shared_dir
from tallyfold.sources.tables import read_table

WHITE = " \t\n\r\x0b\x0c"


def ngrams(text: str | None, length: int) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in WHITE:
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    if 0 < len(words) < length:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i : i + length]) for i in range(len(words) - length + 1)) if words else frozenset()


def all_pairs_classes(rows: list[tuple], rule: Similarity) -> dict:
    sets = {doc: ngrams(text, rule.ngram) for doc, text in rows}
    label = {doc: doc for doc in sets}
    ordered = sorted(sets)
    changed = True
    links = [
        (a, b)
        for i, a in enumerate(ordered)
        for b in ordered[i + 1 :]
        if sets[a] and sets[b] and rule.den * len(sets[a] & sets[b]) >= rule.num * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def classes(frame) -> dict:
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in frame.collect()}


def edited_copies(seed: int, copies: int, words: int, most_edits: int) -> list[str]:
    """Invented texts: copies of one base, each with a few words replaced."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(words)]
    out = []
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randrange(most_edits + 1)):
            text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("rule", [Similarity(3, 9, 10), Similarity(5, 4, 5), Similarity(1, 1, 2)])
def test_borderline_copies_lose_no_link(spark, rule):
    texts = [t for seed, n in enumerate((12, 40, 150, 700)) for t in edited_copies(seed, 30, n, max(2, n // 12))]
    rows = list(enumerate(texts))
    random.Random(5).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert classes(near_duplicate_classes(docs, rule)) == all_pairs_classes(rows, rule)


def test_odd_rows(spark):
    rows = [
        (9, None), (8, ""), (7, " \n\t"), (6, "One two"), (5, "one two"), (4, "ONE  two"), (3, "one"), (2, "one"),
        (1, "ÄB äb Äb"), (0, "äb ÄB äB"), (10, "a b c d e f"), (11, "a b c d e f " * 20_000),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, doc int, component string")
    rule = Similarity(3, 9, 10)
    assert classes(near_duplicate_classes(docs, rule)) == all_pairs_classes(rows, rule)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicate_classes(docs).collect() == []


def test_documents_table(spark, tables_dir):
    rows = [(r["doc_id"], r["text"]) for r in read_table(spark, tables_dir, "documents").collect()]
    assert classes(linked_documents(spark, tables_dir)) == all_pairs_classes(rows, Similarity(3, 9, 10))


def test_texts_unlike_all_others_leave_little_on_disk(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(600))) for i in range(300)]
    pattern = f"{shared_dir(spark).removeprefix('file:')}/tallyfold/**"
    before = set(glob.glob(pattern, recursive=True))
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string"), Similarity(5, 4, 5))
    assert found.where("doc_id != component_id").count() == 0
    new = [p for p in set(glob.glob(pattern, recursive=True)) - before if os.path.isfile(p)]
    assert new and sum(map(os.path.getsize, new)) < sum(len(text) for _, text in rows) / 4
