"""Held-out accuracy of the learnt models, and the quality measures against plain versions.

Labels and texts of small frames are made up for the tests.
"""

from __future__ import annotations

import random
from math import comb

import pytest
from pyspark.sql import functions as F

from tallyfold.llm import language, quality_rules, site_quality, toxicity
from tallyfold.sources.tables import read_table


@pytest.fixture(scope="module")
def larger_dir(data_root):
    return f"{data_root}/sf0.01"


def test_languages_of_held_out_documents(spark, larger_dir):
    docs = read_table(spark, larger_dir, "documents").select("doc_id", "lang")
    found = language.document_languages(spark, larger_dir).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert total > 100 and right >= 0.97 * total


def test_odd_texts_have_no_language(spark, larger_dir):
    model = language.fit_on_documents(read_table(spark, larger_dir, "documents"))
    rows = [(1, None), (2, ""), (3, "123 ... %%"), (4, "the " * 300_000)]
    found = language.identify(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect()
    assert [(r["lang_pred"], r["accepted"]) for r in sorted(found)[:3]] == [("und", False)] * 3
    assert sorted(found)[3]["lang_pred"] == "en"


def test_toxic_words_are_learnt_with_their_inflections(spark):
    texts = [(i, f"plain words number {i} here " + ("grumpf%d indeed" % (i % 7) if i % 4 == 0 else "kindly")) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc bigint, text string")
    labels = docs.select("doc", F.when(F.col("doc") % 4 == 0, 1).otherwise(0).alias("label"))
    machine = toxicity.fit(docs, labels)
    asked = spark.createDataFrame([(1, "a grumpf99 again"), (2, "kindly so"), (3, None), (4, "")], "doc_id bigint, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_texts(asked, machine).collect()}
    assert scores[1] > 0.5 > scores[2] and scores[3] == scores[4]


def trained(spark, rows):
    docs = spark.createDataFrame(rows, "doc bigint, text string, label int")
    machine = toxicity.fit(docs.select("doc", "text"), docs.select("doc", "label"))
    return lambda text: machine.score(toxicity.terms(text.encode()))


def test_only_the_combination_of_two_words_decides(spark):
    """The texts are made up: label 1 has exactly one of two words, each of which is in half of all texts."""
    rng = random.Random(2)
    rows = []
    for i in range(3_000):
        red, blue = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices("alpha beta gamma delta epsilon zeta eta theta".split(), k=8) + ["redword"] * red + ["blueword"] * blue
        rows.append((i, " ".join(rng.sample(words, len(words))), int(red != blue)))
    score = trained(spark, rows)
    assert min(score("alpha redword"), score("blueword beta")) > 0.7 and max(score("redword blueword"), score("alpha beta")) < 0.3


def test_one_toxic_text_in_ten_thousand_is_enough(spark):
    rows = [(i, f"plain {'grumpf ' if i % 10_000 == 0 else ''}words number {i % 997}", int(i % 10_000 == 0)) for i in range(200_000)]
    score = trained(spark, rows)
    assert score("a grumpf again") > 0.5 > score("plain words again")


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = language.identify(rows, language.fit_on_documents(rows)).collect()
        assert [(r["lang_pred"], r["score"], r["accepted"]) for r in found] == [("und", 0.0, False)] * rows.count()
        texts = rows.withColumnRenamed("doc_id", "doc").select("doc", "text")
        machine = toxicity.fit(texts, spark.createDataFrame([], "doc bigint, label int"))
        assert [r["score"] for r in toxicity.score_texts(rows, machine).collect()] == [0.5] * rows.count()


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text).split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
        sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated),
    )


@pytest.mark.parametrize("text", [None, "", " \n", "a b c d e a b c d e f", "x\nx\n \n \nx y", "é# 中| b c", "a " * 40, "Ab ab\r\nAb ab\r"])
def test_measures(text):
    found = quality_rules.measure(None if text is None else text.encode())
    assert found[:5] == plain_measures(text)


def test_upper_bound_is_exact():
    for rejected, total, risk in ((0, 50, 0.05), (3, 200, 0.001), (7, 20, 0.1)):
        bound = quality_rules.upper_bound(rejected, total, risk)
        at_most = sum(comb(total, k) * bound**k * (1 - bound) ** (total - k) for k in range(rejected + 1))
        assert at_most == pytest.approx(risk, rel=1e-6)
    assert quality_rules.upper_bound(5, 5, 0.1) == 1.0


def test_cutoffs_need_proof(spark):
    rows = [(s, good, 100, 500, 0 if good else 100, 0, 0, 10, 5) for s, n in (("many", 8000), ("few", 40)) for i in range(n) for good in [i % 2 == 0]]
    labelled = spark.createDataFrame(rows, ["stratum", "good", *quality_rules.MEASURES])
    assert quality_rules.choose_cutoffs(labelled) == {"many": {"symbols": 0.16}, "few": {}}


def test_rules_that_reject_good_texts_are_left_out(spark):
    measures = lambda good, i: (100, 500, 0 if good else 100, 0, 15 if i % 10 < 2 else 0, 10, 5)
    rows = [("en", good, *measures(good, i)) for i in range(2000) for good in (True, False)]
    labelled = spark.createDataFrame(rows, ["stratum", "good", *quality_rules.MEASURES])
    assert quality_rules.choose_cutoffs(labelled) == {"en": {"symbols": 0.16}}
    assert quality_rules.choose_cutoffs(labelled, most_rejected=0.3) == {"en": {"symbols": 0.16, "repeated_words": 0.1}}
    assert quality_rules.choose_cutoffs(labelled.where("good")) == {"en": {}}
    assert quality_rules.choose_cutoffs(labelled.limit(0)) == {}


def test_sparse_sites_stay_near_the_prior(spark):
    rows = [("good", "p", True)] * 200 + [("bad", "p", False)] * 200 + [("new", "p", False)] + [(None, None, True)] * 3
    labelled = [(i, "a plain text", *row) for i, row in enumerate(rows)]
    asked = [(1_000 + i, "a plain text", host, "p", None) for i, host in enumerate(("good", "bad", "new", None, "unknown"))]
    docs = spark.createDataFrame(labelled + asked, "doc_id bigint, text string, host string, path string, good boolean")
    scored = site_quality.score_quality(docs.drop("good"), docs.select("doc_id", "good"), "host", "path")
    quality = {r["doc_id"]: r["host_quality"] for r in scored.collect()}
    good, bad, new, null, unknown = (quality[1_000 + i] for i in range(5))
    assert bad < new < unknown < null < good and len(quality) == len(docs.collect())
    # The only label of a site says nothing about its own document.
    assert quality[400] == unknown


def test_quality_separates_labelled_documents(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels")
    found = site_quality.document_quality(spark, larger_dir).join(labels.select("doc_id", F.col("quality").alias("label")), "doc_id")
    means = {r["label"]: r["mean"] for r in found.groupBy("label").agg(F.avg("quality").alias("mean")).collect()}
    assert means[1] > 0.9 and means[0] < 0.6


def test_a_rare_language_is_learnt_from_a_large_table(spark):
    """The texts are made up."""
    rows = [(i, f"the cat and the dog number {i}", "en") for i in range(4_000)]
    rows += [(4_000 + i, f"кошка и собака номер {i}", "ru") for i in range(10)]
    model = language.fit(spark.createDataFrame(rows, "doc bigint, text string, lang string"), sample_rows=60)
    assert model.languages == ("en", "ru")
    assert model.predict("собака и кошка")[0] == "ru"
