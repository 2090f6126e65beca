"""Spelling variants against a comparison of every two words. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tallyfold.llm.spelling import Acceptor, spelling_variants

SCHEMA = "doc_id bigint, text string"


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def plain_variants(texts, least_chars, least_count, ratio) -> set[tuple]:
    cased = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(cased) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or "") if len(w) >= least_chars)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    forms = {w: b if b is not None and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(word):
        while forms[word] is not None:
            word = forms[word]
        return word

    return {(w, forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}


def found(spark, texts, *rule) -> set[tuple]:
    rows = spelling_variants(spark.createDataFrame(list(enumerate(texts)), SCHEMA), "text", *rule).collect()
    assert len(rows) == len({r["word"] for r in rows})
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("rule", [(1, 1, 3), (4, 2, 2), (7, 2, 10)])
def test_equals_a_comparison_of_all_words(spark, rule):
    rng = random.Random(5)
    texts = []
    for _ in range(60):
        words = ["".join(rng.choices("abÀé", k=rng.randint(1, 9))) for _ in range(60)]
        texts.append(" ".join(w for w in words for _ in range(int(rng.paretovariate(0.6)) % 90 + 1)))
    texts += [None, "", " .,", "Größere größere GRöSSERE größeren", "aaaaaaa aaaaaaaa " * 3, texts[0]]
    assert found(spark, texts, *rule) == plain_variants(texts, *rule)


def test_forms_lead_to_a_root(spark):
    texts = ["abcdefgh " * 2000 + "abcdefgx " * 150 + "abcdefyx " * 12 + "abcdezyx"]
    roots = {word: (form, root) for word, form, root, *_ in found(spark, texts, 7, 1, 10)}
    assert roots["abcdezyx"] == ("abcdefyx", "abcdefgh") and roots["abcdefgh"] == (None, "abcdefgh")


def test_very_long_words_and_an_empty_table(spark):
    long = "ab" * 40_000
    assert found(spark, [long, long + "c", long[1:]], 7, 1, 10) == {
        (long, None, long, 1, 2, None), (long + "c", None, long + "c", 1, 1, None), (long[1:], None, long[1:], 1, 1, None)
    }
    assert found(spark, []) == set()


def test_acceptor_is_minimal():
    acceptor = Acceptor()
    start = acceptor.start(sorted(a + b for a in "pqr" for b in ("ing", "ung")))
    assert len(acceptor.arcs) == 5 and sorted(acceptor.common(start, start)) == ["ping", "pung", "qing", "qung", "ring", "rung"]
