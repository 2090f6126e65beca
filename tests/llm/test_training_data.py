"""Packing, line deduplication, mixing, archives and search against plain versions, with odd rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyfold.llm import line_dedup, mixing, packing, vector_search, warc
from tallyfold.sources.tables import read_table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def odd_docs(spark):
    rng = random.Random(1)
    rows = [
        (0, None, None), (1, "", "a"), (2, "  \n ", "a"), (3, "one", "b"), (4, "one", "b"),
        (5, "x<|endoftext|>y It's 12 o'clock\r\né中\U0001f600", None), (6, " ".join(f"w{rng.random()}" for _ in range(3000)), "a"),
    ]
    rows += [(i, " ".join(rng.choice("abc def ghi".split()) for _ in range(rng.randrange(1, 400))), "ab"[i % 2]) for i in range(7, 60)]
    return rows, spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, source string, size int, doc string")


def test_packing_round_trip(spark):
    rows, docs = odd_docs(spark)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for d, t, _ in rows}
    pieces = packing.pack(docs.repartition(3), TOKENIZER, length=128, open_windows=4).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(dict)
    for p in pieces:
        by_doc[p["doc_id"]][p["start"]] = p["ids"]
        by_sequence[p["sequence_id"]][p["offset"]] = len(p["ids"])
        assert p["doc_tokens"] == len(wanted[p["doc_id"]])
    assert {d: [i for s in sorted(x) for i in x[s]] for d, x in by_doc.items()} == wanted
    for sequence in by_sequence.values():
        end = 0
        for offset in sorted(sequence):
            assert offset == end
            end += sequence[offset]
        assert end <= 128
    assert len(by_sequence) == -(-sum(map(len, wanted.values())) // 128)


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_packing_a_million_spaces_or_line_ends(spark, gap):
    text = f"before{gap * 1_000_000}after"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), TOKENIZER).orderBy("start").collect()
    assert [i for p in pieces for i in p["ids"]] == [*Tokenizer.from_file(TOKENIZER).encode(text, add_special_tokens=False).ids, 0]


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack(docs, TOKENIZER).count() == 0


def test_repeated_lines(spark):
    rng = random.Random(2)
    line = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n)).strip() + "."
    long, other = line(300), line(200)
    near = long[:150] + "#" + long[151:]
    rows = [
        (3, f"{long}\nkept three\n{other}"), (1, f"{near}\n\nshort"), (2, f"  {other}\t\nshort\n{line(120)}"),
        (4, f"{long}\r\n{long}"), (5, None), (6, ""), (7, line(20_000)),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, line int")
    found = {r["doc_id"]: (r["text"], r["lines_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    texts = dict(rows)
    assert found == {
        1: (texts[1], 0), 2: (texts[2], 0), 3: ("kept three", 2), 4: ("", 2), 5: (None, 0), 6: ("", 0), 7: (texts[7], 0),
    }


def framed_lines(lines: int, pairs: int) -> list[str]:
    """Made-up footer lines with one long common part, about 0.75 similar; the first ``pairs`` have a near copy at the end."""
    rng = random.Random(3)
    word = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    frame = word(130)
    found = [f"{frame}{word(20)}" for _ in range(lines)]
    return found + [f"{line[:-3]}{word(3)}" for line in found[:pairs]]


def test_similar_lines_among_many_with_a_common_part(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK_POSITIONS", 2_000)
    texts = framed_lines(120, 30)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [{t[i : i + 8] for i in range(len(t) - 7)} for t in texts]
    alike = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    assert [(a, b) for b in range(150) for a in range(b) if alike(a, b)] == [(i, 120 + i) for i in range(30)]
    assert {r["doc"] for r in line_dedup.repeated_lines(docs).collect()} == set(range(120, 150))


def test_letter_case_makes_no_difference_to_repeated_lines(spark):
    docs = spark.createDataFrame([(1, "All rights reserved, école."), (2, "ALL RIGHTS RESERVED, ÉCOLE.")], "doc_id bigint, text string")
    assert [tuple(r) for r in line_dedup.repeated_lines(docs).collect()] == [(2, 0)]


def test_short_lines_repeat_only_if_they_are_equal(spark):
    text = "Subscribe now\n版权所有，违者必究\nitem number 1{}\nreturn"
    docs = spark.createDataFrame([(1, text.format("")), (2, text.format("2"))], "doc_id bigint, text string")
    assert sorted(tuple(r) for r in line_dedup.repeated_lines(docs).collect()) == [(2, 0), (2, 1)]


def test_line_deduplication_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert line_dedup.drop_repeated_lines(docs).collect() == []


def plain_targets(sizes: dict, mix: mixing.Mix) -> dict:
    """Share out by weight; whoever is over the limit gets the limit, until nobody is."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: mix.weights[i % len(mix.weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = mix.total * sum(sizes.values()) - sum(mix.most_passes * sizes[s] for s in full)
        level = left / max(1, sum(weight[s] for s in names if s not in full))
        over = {s for s in names if s not in full and level * weight[s] > mix.most_passes * sizes[s]}
        if not over:
            return {s: mix.most_passes * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


def test_mix_reaches_its_targets(spark):
    rows, docs = odd_docs(spark)
    mix = mixing.Mix(block_words=16)
    sizes, pieces = mixing.mix_documents(docs, mix)
    words = {d: len((t or "").split()) for d, t, _ in rows}
    by_source = defaultdict(int)
    for d, _, s in rows:
        by_source[s] += words[d]
    targets = plain_targets(by_source, mix)
    assert {r["doc"]: (r["size"], r["source_size"]) for r in sizes.collect()} == {d: (words[d], by_source[s]) for d, _, s in rows}
    for r in sizes.collect():
        assert r["target"] == pytest.approx(targets[rows[r["doc"]][2]])
    taken, slots = defaultdict(int), defaultdict(int)
    for p in pieces.collect():
        taken[p["doc"]] += p["words"]
        slots[p["slot"]] += p["words"]
    assert max(slots.values()) <= 16
    assert all(n <= 2 * words[d] for d, n in taken.items())
    for source, target in targets.items():
        assert abs(sum(n for d, n in taken.items() if rows[d][2] == source) - target) <= 1
    assert sorted(pieces.collect()) == sorted(mixing.mix_documents(docs.repartition(5), mix)[1].collect())


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/\n1", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "\x1fé" * 9000)]
    pages += [(i, f"u{i}", f"<p>{random.Random(i).random()}</p>" * (i % 50)) for i in range(6, 300)]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    archives = warc.write_archives(frame, f"{scratch}/archives")
    first: dict = {}
    for page, _, html in pages:
        first.setdefault(html or "", page)
    whole = warc.read_archives(archives).collect()
    for range_bytes in (777, 5000):
        assert sorted(r[:2] for r in warc.read_archives(archives, range_bytes).collect()) == sorted(r[:2] for r in whole)
    found = {int(r["record_id"].removeprefix("urn:page:")): r for r in whole}
    assert len(whole) == len(found) == len(pages)
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        revisit = first[html or ""] != page
        assert (row["record_type"], row["payload_bytes"]) == ("revisit" if revisit else "response", len(payload))
        assert row["payload_digest"] == warc.payload_digest(payload)
        assert row["refers_to"] == (f"urn:page:{first[html or '']}" if revisit else None)
        assert revisit or row["payload"] == payload
    for row in archives.collect():
        assert gzip.open(row["path"]).read().count(b"WARC/1.1\r\n") > 0


def plain_nearest(rows: list, queries: set, k: int) -> dict:
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
    out = {}
    for query in queries:
        scores = (matrix * matrix[ids == query][0]).sum(axis=1)
        out[query] = [int(ids[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query][:k]
    return out


def test_nearest_in_a_small_table(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(60)]
    rows += [(60 + i, rows[0][1]) for i in range(30)]
    bad = [(100, None), (101, [0.0] * 8), (102, [float("nan")] * 8), (103, [None] + [1.0] * 7), (104, [1.0]), (105, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    found = defaultdict(dict)
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect():
        found[r["query_id"]][r["rank"]] = r["vec_id"]
    assert {q: [x[i] for i in sorted(x)] for q, x in found.items()} == plain_nearest(rows, {0, 20, 40, 60, 80}, 20)


# The second case has more vectors than its parts should hold, so parts are cut again.
@pytest.mark.parametrize("rows_per_part, sample_rows", [(250, 1500), (100, 640)])
def test_learned_partitions_find_nine_in_ten(spark, rows_per_part, sample_rows):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.5 * rng.normal(size=16)]) for i in range(3000)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=10, rows_per_part=rows_per_part, sample_rows=sample_rows).collect()
    exact = plain_nearest(rows, {r["query_id"] for r in found}, 10)
    assert len(exact) == 60
    assert sum(r["vec_id"] in exact[r["query_id"]] for r in found) >= 0.9 * 600


def test_mixed_texts_reach_their_targets_with_long_documents(spark):
    long = " \n" + " ".join(f"w{i}" for i in range(9_000)) + " "
    rows = [(1, long, "a"), (2, "only few\twords ", "a"), (3, long, "b"), (4, long, "c"), (5, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mix = mixing.Mix(weights=(5, 2, 3), total=0.4, most_passes=2)
    sizes, _ = mixing.mix_documents(docs, mix)
    targets = {r["doc"]: round(r["target"]) for r in sizes.collect()}
    mixed = mixing.mixed_texts(docs, mix).collect()
    taken = defaultdict(int)
    for row in mixed:
        assert dict((d, t) for d, t, _ in rows)[row["doc_id"]].startswith(row["text"])
        taken[row["source"]] += len(row["text"].split())
    assert taken == {"a": targets[1], "b": targets[3], "c": targets[4]}
