"""Line indexes from parts of any size, against a plain split. Texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from tallyfold.sources.parts import content_parts, file_parts, line_index

RNG = random.Random(6)
TEXTS = [None, "", "\n", "\r\n", "\r", "\n\n", "\r\r\n", "a", "a\n", " a\tb\r\n\r\nc  é中\rd\n\n", "no end   here"]
TEXTS += ["".join(RNG.choices(["\r", "\n", "\r\n", " ", "\t", "a", "é", "中"], k=200)) for _ in range(5)]


def plain_index(content: str | None) -> list[tuple]:
    """Follows the bytes one by one."""
    data, lines, start, at, tokens, first = (content or "").encode(), [], 0, 0, 0, 0
    while at < len(data):
        if data[at] in b"\r\n":
            end, at = at, at + (2 if data[at : at + 2] == b"\r\n" else 1)
            tokens += 1
            lines.append((start, end - start, first))
            start, first = at, tokens
        else:
            tokens += data[at] in b" \t"
            at += 1
    if start < len(data):
        lines.append((start, len(data) - start, first))
    return [] if content in ("\n", "\r", "\r\n") else [(i + 1, *line) for i, line in enumerate(lines)]


@pytest.mark.parametrize("size", [1, 2, 7, 1 << 20])
def test_every_part_size_gives_the_same_lines(spark, size):
    files = spark.createDataFrame(list(enumerate(TEXTS)), "file_id bigint, content string")
    found = sorted(tuple(r) for r in line_index(content_parts(files, size), size).collect())
    assert found == sorted((i, *line) for i, text in enumerate(TEXTS) for line in plain_index(text))


def test_files_are_read_in_ranges(spark, scratch):
    for i, text in enumerate(TEXTS[7:]):
        with open(os.path.join(scratch, f"{i}.txt"), "wb") as file:
            file.write(text.encode())
    found = sorted(tuple(r)[1:] for r in line_index(file_parts(spark, scratch, 13), 13).collect())
    assert found == sorted(line for text in TEXTS[7:] for line in plain_index(text))
