"""Tokenising, word counts and text statistics on small hand-built files."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyfold.functions.text import document_tokens, split_tokens
from tallyfold.operators import similarity, sketches
from tallyfold.operators import text as T
from tallyfold.sources.documents import scan_documents

FILES_SCHEMA = "file_id bigint, path string, content string"


def files_df(spark, contents):
    return spark.createDataFrame([(i, f"f{i}.txt", c) for i, c in enumerate(contents)], FILES_SCHEMA)


def expected_tokens(text: str) -> list[str]:
    """Split at single space/LF/tab, dropping trailing empty pieces (empty text gives one)."""
    if text == "":
        return [""]
    parts = re.split("[ \n\t]", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_normalize(text: str) -> str:
    t = re.sub("\r\n?", "\n", text)
    return t[:-1] if t.endswith("\n") else t


@pytest.mark.parametrize("text,tokens", [
    ("a b\tc\nd", ["a", "b", "c", "d"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a \n\t", ["a"]),
    ("", [""]),
    (" \n", []),
    ("A a a,", ["A", "a", "a,"]),
    ("a\r\nb", ["a\r", "b"]),
])
def test_split_tokens_edge_cases(spark, text, tokens):
    row = spark.createDataFrame([(text,)], "t string").select(split_tokens(F.col("t")).alias("x")).first()
    assert row.x == tokens


# Made-up file contents covering line endings, separators, empty files and non-ASCII text.
ODD_CONTENTS = [
    "bus\ncar\nplane\ncar", "car\nship\nplane\nplane", "", " \t\n", "x\r\ny\rz\r\n", "a  b \n\n",
    "Tas, tas TAS tas", "café café Ｔas", "​zero width", None, "end\n\n", "\t lead",
]


def test_word_count_matches_the_token_rule_and_order(spark):
    df = T.word_count(files_df(spark, ODD_CONTENTS))
    rows = df.collect()
    expected = Counter(t for c in ODD_CONTENTS if c is not None for t in expected_tokens(expected_normalize(c)))
    assert {r.word: r["count"] for r in rows} == dict(expected)
    words = [r.word for r in rows]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))


def test_word_sample_counts(spark):
    rows = T.word_count(files_df(spark, ODD_CONTENTS[:2])).collect()
    assert [(r.word, r["count"]) for r in rows] == [("bus", 1), ("car", 3), ("plane", 3), ("ship", 1)]


def test_tokenize_positions_and_grouping(spark):
    files = files_df(spark, ODD_CONTENTS)
    tok = T.tokenize(files)
    got = {(r.file_id, r.pos): r.word for r in tok.collect()}
    expected = {}
    for i, c in enumerate(ODD_CONTENTS):
        if c is None:
            continue
        for p, w in enumerate(expected_tokens(expected_normalize(c))):
            expected[(i, p)] = w
    assert got == expected
    assert tok.where(F.col("value") != 1).count() == 0


def test_scan_documents_normalises_line_endings_only(spark):
    rows = {r.file_id: r.text for r in scan_documents(files_df(spark, ODD_CONTENTS)).collect()}
    assert rows == {i: expected_normalize(c) for i, c in enumerate(ODD_CONTENTS) if c is not None}


def test_report_lines(spark):
    lines = [r.line for r in T.word_count_report_lines(T.word_count(files_df(spark, ["b a a", "a  c"]),
                                                                    ordered=False)).collect()]
    assert lines == [" -> 1", "a -> 3", "b -> 1", "c -> 1"]


def test_per_file_counts_sum_to_word_count(spark):
    files = files_df(spark, ODD_CONTENTS)
    per_file = T.word_count_per_file(files).groupBy("word").agg(F.sum("count").alias("n"))
    total = T.word_count(files, ordered=False)
    assert per_file.join(total, "word").where(F.col("n") != F.col("count")).count() == 0
    assert per_file.count() == total.count()


def test_document_frequency_and_tf_idf(spark):
    files = files_df(spark, ["a b a", "a c", "", " "])
    df = {r.word: (r.files, r["count"]) for r in T.document_frequency(files).collect()}
    assert df == {"a": (2, 3), "b": (1, 1), "c": (1, 1), "": (1, 1)}
    tfidf = {(r.file_id, r.word): r for r in T.tf_idf(files).collect()}
    import math
    n = 3
    assert tfidf[(0, "a")].tf == pytest.approx(2 / 3)
    assert tfidf[(0, "a")].idf == pytest.approx(math.log(n / 2))
    assert tfidf[(1, "c")].tfidf == pytest.approx(0.5 * math.log(3))
    sums = T.tf_idf(files).groupBy("file_id").agg(F.sum("tf").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-12 for r in sums)


def test_top_words_order_and_ties(spark):
    rows = T.top_words(files_df(spark, ["b a c b a", "c d"]), 3).collect()
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]


def test_normalized_word_count_laws(spark):
    contents = ["Tas, tas TAS tas!", "café café Ｔas", "Straße strasse", "　x　"]
    got = {r.word: r["count"] for r in T.normalized_word_count(files_df(spark, contents)).collect()}
    assert got["tas"] == 5
    assert got["café"] == 2
    assert got["straße"] == 1 and got["strasse"] == 1
    assert got["x"] == 1


def test_bigram_counts_within_files(spark):
    files = files_df(spark, ["a b a b", "b a", "solo", ""])
    got = {(r.first, r.second): r["count"] for r in T.bigram_count(files).collect()}
    assert got == {("a", "b"): 2, ("b", "a"): 2}


def test_inverted_index_positions(spark):
    files = files_df(spark, ["x y x", "y"])
    rows = {r.word: (r.files, [(p.file_id, p.positions) for p in r.postings]) for r in T.inverted_index(files).collect()}
    assert rows == {"x": (1, [(0, [0, 2])]), "y": (2, [(0, [1]), (1, [0])])}


def test_text_file_stats(spark):
    files = files_df(spark, ["ab\r\ncd\n", "", "éé x", None])
    rows = {r.file_id: r for r in T.text_file_stats(files).collect()}
    assert (rows[0].bytes, rows[0].chars, rows[0].lines, rows[0].tokens, rows[0].distinct_tokens) == (7, 7, 2, 2, 2)
    assert (rows[1].lines, rows[1].tokens, rows[1].distinct_tokens) == (0, 1, 1)
    assert (rows[2].bytes, rows[2].chars) == (6, 4)
    assert rows[3].bytes is None and rows[3].tokens is None and rows[3].lines is None


def test_word_length_histogram_code_points(spark):
    files = files_df(spark, ["\U0001F600 é ab", ""])
    got = {r.length: r.tokens for r in T.word_length_histogram(files).collect()}
    assert got == {1: 1, 2: 2, 0: 1}


def test_duplicate_files(spark):
    files = files_df(spark, ["same\r\n", "same", "other", "", "", "same\n"])
    got = sorted((r.file_id, r.group_id, r.copies) for r in T.duplicate_files(files).collect())
    assert got == [(0, 0, 3), (1, 0, 3), (3, 3, 2), (4, 3, 2), (5, 0, 3)]


def test_repeated_lines(spark):
    files = files_df(spark, ["head\nbody one\nhead", "head\nbody two", "solo\n\n"])
    got = {r.line: (r.files, r.occurrences) for r in T.repeated_lines(files).collect()}
    assert got == {"head": (2, 3)}


def test_near_duplicates_against_exact_jaccard(spark):
    base = " ".join(f"w{i}" for i in range(60))
    contents = [base, base + " extra", base, " ".join(f"v{i}" for i in range(60)), "too short", base.replace("w30", "zz")]
    got = {(r.file_a, r.file_b): r.similarity for r in similarity.near_duplicate_pairs(files_df(spark, contents)).collect()}

    def shingles(t):
        toks = expected_tokens(t)
        return {tuple(toks[i:i + 5]) for i in range(len(toks) - 4)}

    for a in range(len(contents)):
        for b in range(a + 1, len(contents)):
            sa, sb = shingles(contents[a]), shingles(contents[b])
            if len(expected_tokens(contents[a])) < 5 or len(expected_tokens(contents[b])) < 5:
                assert (a, b) not in got
                continue
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.9:
                assert got[(a, b)] == pytest.approx(j, abs=0.1)
            if j < 0.7:
                assert (a, b) not in got


def test_approx_distinct_words_and_heavy_hitters(spark):
    contents = [" ".join(f"t{i % 50}" for i in range(1000)), "", "a a a"]
    files = files_df(spark, contents)
    est = {r.file_id: (r.tokens, r.distinct_words) for r in sketches.approx_distinct_words(files).collect()}
    assert est[0][0] == 1000 and abs(est[0][1] - 50) <= max(2, 0.05 * 50)
    assert est[1] == (1, 1) and est[2] == (3, 1)
    hh = {r.word: r.est_count for r in sketches.heavy_hitters(files, 0.01).collect()}
    assert hh["t0"] == 20 and len(hh) == 50 and "a" not in hh and "" not in hh


def test_document_tokens_null_content(spark):
    assert spark.createDataFrame([(None,)], "c string").select(document_tokens(F.col("c")).alias("t")).first().t is None


def test_whole_file_scan_reads_one_text_per_file(spark, scratch):
    import os
    from tallyfold.sources.documents import read_text_files
    os.makedirs(os.path.join(scratch, "docs"))
    contents = {"a.txt": b"bus\r\ncar\r\nplane\r\ncar", "b.txt": b"car\nship\nplane\nplane\n", "c.txt": b"x\ry"}
    for name, data in contents.items():
        with open(os.path.join(scratch, "docs", name), "wb") as fh:
            fh.write(data)
    files = read_text_files(spark, os.path.join(scratch, "docs"))
    docs = {os.path.basename(r.path): r.text for r in scan_documents(files).collect()}
    assert docs == {"a.txt": "bus\ncar\nplane\ncar", "b.txt": "car\nship\nplane\nplane", "c.txt": "x\ny"}
    counts = {r.word: r["count"] for r in T.word_count(files).collect()}
    assert counts == {"bus": 1, "car": 3, "plane": 3, "ship": 1, "x": 1, "y": 1}


def test_tokenizer_property_against_the_rule(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.lists(st.text(alphabet="ab \n\t\r", max_size=12), min_size=50, max_size=50)

    @settings(max_examples=4, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
        got = {r.i: r.x for r in df.select("i", document_tokens(F.col("t")).alias("x")).collect()}
        assert got == {i: expected_tokens(expected_normalize(t)) for i, t in enumerate(batch)}

    check()
