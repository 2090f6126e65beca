"""Line deduplication of the given documents against a comparison of all lines that share a shingle."""

from __future__ import annotations

from collections import Counter, defaultdict

from tallyfold.llm.line_dedup import repeated_lines
from tallyfold.sources.tables import read_table


def plain_repeats(texts: list[tuple[int, str | None]]) -> tuple[set[tuple], set[tuple]]:
    """Places of the lines that equal an earlier one, and of those that are only similar to one or joined to it by others."""
    first: dict[str, tuple] = {}
    equal, lines = set(), []
    for doc, text in sorted(texts):
        for number, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\r").lower()
            if len(line.encode()) >= 12:
                lines.append(((doc, number), line))
                if first.setdefault(line, (doc, number)) != (doc, number):
                    equal.add((doc, number))
    parent = {place: place for place in first.values()}

    def root(place: tuple) -> tuple:
        while parent[place] != place:
            place = parent[place]
        return place

    sets: dict[tuple, set[str]] = {}
    holders = defaultdict(list)
    for line, place in first.items():
        if len(line) >= 16:
            shingles = {line[i : i + 8] for i in range(max(1, len(line) - 7))}
            for other, common in Counter(o for s in shingles for o in holders[s]).items():
                if 10 * common >= 8 * (len(shingles) + len(sets[other]) - common):
                    one, two = sorted((root(place), root(other)))
                    parent[two] = one
            sets[place] = shingles
            for s in shingles:
                holders[s].append(place)
    return equal, {place for place, line in lines if root(first[line]) != place} - equal


def test_all_equal_and_nearly_all_similar_lines_are_found(spark, data_root):
    docs = read_table(spark, f"{data_root}/sf0.01", "documents").select("doc_id", "text")
    equal, similar = plain_repeats([tuple(r) for r in docs.collect()])
    found = {tuple(r) for r in repeated_lines(docs).collect()}
    assert len(equal) > 1_000 and len(similar) > 100
    assert equal <= found and found <= equal | similar
    assert len(found & similar) >= 0.98 * len(similar)
