"""Removing lines that repeat, exactly or nearly, anywhere in a collection of texts.

A line's characters are cut into overlapping shingles. MinHash values of the
shingles, grouped into bands, bring similar lines together; the Jaccard
similarity of a pair's shingles is then computed exactly, and a distributed
union-find keeps the first line of each class of similar lines.

Everything runs as DataFrame operations. Signatures are computed once and
stored; later steps work on hashes, and only lines that may be similar to
another one are read again. The lines that share a band are first compared with
one of them only. Just where that leaves them in several classes, as with lines
that have a long common part and differ in the rest, they are compared with a
few more, and then with all lines of the other classes, in blocks of bounded size. MinHash values and
lengths rule out most of these pairs before their shingles are compared, and a
pair is compared in the first band only that it shares.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.components import connected_components
from tallyfold.llm.marks import marked, marks
from tallyfold.plans.workspace import stored
from tallyfold.sources.tables import read_table

# Shingle positions that one row of the signature step covers.
POSITIONS_PER_ROW = 4
# Of the MinHash values of two lines that share a band, the part that must agree.
# Of lines that are just similar enough, about one in a thousand agrees on fewer.
LEAST_AGREEING = 0.45
# Characters that the lines of one compared block have together (more only where one line has more).
BLOCK_POSITIONS = 200_000
# Further lines of a band that its others are compared with before all are.
MORE_CENTRES = 4


@dataclass(frozen=True)
class LineRule:
    """Lines of at least ``least_chars`` characters repeat if their shingles' similarity reaches ``similarity``.

    Shorter ones repeat only if they are equal, from ``least_bytes`` bytes of
    UTF-8 on: scripts with more bytes a character say more in each.
    """

    shingle: int = 8
    similarity: float = 0.8
    bands: int = 5
    rows: int = 3
    least_chars: int = 16
    least_bytes: int = 12


def _clean(line: str) -> Column:
    """A line in lower case and without outer spaces: what is compared."""
    return F.lower(F.trim(line, F.lit(" \t\r")))


def _shingle(position: str, length: int) -> str:
    """SQL for the shingle's hash at a position of ``chars``, which holds four bytes for each character."""
    return f"hash(substring(chars, 4 * ({position}) + 1, {4 * length}))"


def _signatures(docs: DataFrame, doc_id: str, text: str, rule: LineRule) -> DataFrame:
    """``doc, line_no, number, check``, shingle ``positions`` and MinHash values ``m0, m1, ...`` of each line.

    ``number`` and ``check`` are hashes that tell lines apart. Lines that are
    too short to be similar have no positions, and their MinHash values mean nothing.

    Shingles are hashed once. Each MinHash value is the smallest hash after
    flipping a fixed random set of bits, which orders the hashes anew.
    """
    rng = random.Random(20_240)
    flips = [rng.getrandbits(31) for _ in range(rule.bands * rule.rows)]
    split = docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "raw"))
    lines = split.select("doc", "line_no", _clean("raw").alias("line")).where(F.octet_length("line") >= rule.least_bytes)
    chars = lines.select(
        "doc",
        "line_no",
        F.xxhash64("line").alias("number"),
        F.xxhash64(F.lit(1), "line").alias("check"),
        (F.length("line") >= rule.least_chars).alias("long"),
        F.encode("line", "UTF-32").alias("chars"),
    )
    key = ["doc", "line_no", "number", "check"]
    starts = chars.withColumn("last", F.expr(f"greatest(0, cast(length(chars) / 4 as int) - {rule.shingle})")).select(
        *key, "chars", "long", "last", F.explode(F.expr(f"sequence(0, last, {POSITIONS_PER_ROW})")).alias("at")
    )
    # The last shingle fills up the last row: a smallest value stays the same if one comes twice.
    hashes = starts.select(
        *key,
        F.when(F.col("long"), F.col("last") + 1).otherwise(0).alias("positions"),
        *(F.expr(_shingle(f"least(at + {i}, last)", rule.shingle)).alias(f"h{i}") for i in range(POSITIONS_PER_ROW)),
    )
    lowest = [
        F.min(F.least(*(F.col(f"h{i}").bitwiseXOR(F.lit(flip)) for i in range(POSITIONS_PER_ROW)))).alias(f"m{n}")
        for n, flip in enumerate(flips)
    ]
    return hashes.groupBy(*key).agg(F.max("positions").alias("positions"), *lowest)


def _values(rule: LineRule) -> list[str]:
    return [f"m{i}" for i in range(rule.bands * rule.rows)]


def _band_bits(rule: LineRule) -> int:
    """A band's lowest bits tell which of a line's bands it is; so many are needed."""
    return rule.bands.bit_length()


def _members(signatures: DataFrame, rule: LineRule) -> DataFrame:
    """``band, centre, number`` of the lines that share a band with others.

    A band's centre is the line with the smallest number, and has no row of its own.
    """
    bits = _band_bits(rule)

    def band(b: int) -> Column:
        value = F.xxhash64(*_values(rule)[b * rule.rows : (b + 1) * rule.rows])
        return F.shiftleft(F.shiftright(value, bits), bits).bitwiseOR(F.lit(b))

    bands = F.explode(F.array(*(band(b) for b in range(rule.bands))))
    keyed = signatures.where("positions > 0").select("number", bands.alias("band"))
    shared = keyed.groupBy("band").agg(F.min("number").alias("centre"), F.max("number").alias("last"))
    shared = stored(shared.where("centre != last").drop("last"), "shared-bands")
    members = marked(keyed, marks(shared, "band"), "band").where("__marked").drop("__marked").distinct().join(shared, "band")
    return members.where("number != centre").select("band", "centre", "number")


def _possible(rule: LineRule) -> Column:
    """Whether two lines, the columns of one of which start with ``other_``, can be similar.

    Judged by how many MinHash values agree.
    """
    agreeing = sum((F.when(F.col(m) == F.col(f"other_{m}"), 1).otherwise(0) for m in _values(rule)), F.lit(0))
    return agreeing >= LEAST_AGREEING * len(_values(rule))


def _others(rows: DataFrame) -> DataFrame:
    return rows.select(*(F.col(c).alias(f"other_{c}") for c in rows.columns))


def _shingles(line: str, rule: LineRule) -> Column:
    """The set of a line's shingles, as hashes."""
    last = f"greatest(0, length({line}) - {rule.shingle})"
    hashes = f"transform(sequence(0, {last}), i -> {_shingle('i', rule.shingle)})"
    return F.expr(f"transform(array(encode({line}, 'UTF-32')), chars -> array_distinct({hashes}))[0]")


def _similar(one: str, other: str, rule: LineRule) -> Column:
    """Whether two sets of shingles reach the similarity, computed exactly; the sizes give the union.

    The condition names each set once and hands both to a lambda function, so
    that none is made again for its size.
    """
    least = f"{rule.similarity / (1 + rule.similarity)!r}D * (size(p.one) + size(p.other)) - 1e-6D"
    return F.expr(f"exists(array(struct({one} as one, {other} as other)), p -> size(array_intersect(p.one, p.other)) >= {least})")


def _central_links(members: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Numbers ``a, b`` of the lines that are similar to the centre of one of their bands."""
    pairs = members.select("centre", "number").distinct()
    values = lines.drop("line")
    both = pairs.join(values, "number").join(_others(values), F.col("centre") == F.col("other_number")).where(_possible(rule))
    both = both.select("centre", "number").join(lines.select("number", "line"), "number")
    both = both.join(_others(lines.select("number", "line")), F.col("centre") == F.col("other_number")).select(
        F.col("centre").alias("a"), F.col("number").alias("b"), _shingles("line", rule).alias("one"), _shingles("other_line", rule).alias("other")
    )
    return both.where(_similar("one", "other", rule)).select("a", "b")


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``band, number, class`` of the lines in bands that hold several classes."""
    placed = members.select("band", "number").join(classes.withColumnRenamed("node", "number"), "number", "left")
    placed = placed.select("band", "number", F.coalesce("component", "number").alias("class"))
    bands = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    return stored(placed.join(bands.where("low != high").select("band"), "band", "left_semi"), "unsettled-lines")


def _similar_within(left: DataFrame, right: DataFrame, unit: str, near: Column, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Pairs ``a, b`` of classes of similar lines that two sides have in one unit, if ``near`` allows them.

    Texts are moved, and become shingles where they are compared.
    """

    def side(rows: DataFrame) -> DataFrame:
        texts = lines.select("number", "line", F.length("line").alias("length"))
        return rows.join(texts, "number").repartition(unit).withColumn("shingles", _shingles("line", rule)).drop("line")

    near = (F.col(unit) == F.col(f"other_{unit}")) & (F.col("class") != F.col("other_class")) & near & _possible(rule)
    links = side(left).join(_others(side(right)), near & _similar("shingles", "other_shingles", rule))
    return links.select(F.col("class").alias("a"), F.col("other_class").alias("b")).distinct()


def _links_to_more_centres(unsettled: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Pairs ``a, b`` of classes, found by comparing each band's lines with a few more of them.

    That joins most of what belongs together before all lines are compared.
    """
    picks = [F.min_by("number", F.xxhash64(F.lit(i), "number")) for i in range(MORE_CENTRES)]
    centres = unsettled.groupBy("band").agg(F.array_distinct(F.array(*picks)).alias("picks"))
    placed = unsettled.join(lines.select("number", *_values(rule)), "number")
    centres = centres.select("band", F.explode("picks").alias("number")).join(placed, ["band", "number"])
    return _similar_within(placed, centres, "band", F.lit(True), lines, rule)


def _links_across(unsettled: DataFrame, lines: DataFrame, rule: LineRule) -> DataFrame:
    """Pairs ``a, b`` of classes that hold similar lines of one band.

    A large band is cut into parts, and each unit holds two of them. A pair
    belongs to the first band that it shares.
    """
    placed = unsettled.join(lines.select("number", F.length("line").alias("size"), *_values(rule)), "number")
    parts = placed.groupBy("band").agg(F.ceil(F.sum("size") / BLOCK_POSITIONS).alias("parts"))
    cut = placed.join(parts, "band").withColumn("own", F.expr("pmod(xxhash64(number), parts)"))
    cut = cut.withColumn("partner", F.explode(F.expr("sequence(0, parts - 1)")))
    unit = F.xxhash64("band", F.least("own", "partner"), F.greatest("own", "partner"))
    units = cut.withColumn("unit", unit).withColumn("whole", F.col("own") == F.col("partner"))
    units = units.withColumn("nth", F.col("band").bitwiseAND(F.lit((1 << _band_bits(rule)) - 1))).drop("band", "partner", "parts", "size")
    units = stored(units, "line-units")

    earlier = F.lit(False)
    for b in range(rule.bands - 1):
        shared = F.lit(True)
        for m in _values(rule)[b * rule.rows : (b + 1) * rule.rows]:
            shared = shared & (F.col(m) == F.col(f"other_{m}"))
        earlier = earlier | (shared & (F.col("nth") > b))
    near = F.expr("whole or own != other_own") & ~earlier
    apart = F.expr("unit = other_unit and class != other_class")
    left = stored(units.join(_others(units), apart & near & _possible(rule), "left_semi"), "near-lines")
    return _similar_within(left, left, "unit", near & F.expr("number < other_number"), lines, rule)


def _candidates(docs: DataFrame, doc_id: str, text: str, signatures: DataFrame, members: DataFrame, rule: LineRule) -> DataFrame:
    """``number, line`` and the MinHash values of the lines that share a band; each is read from one place only."""
    involved = members.select(F.explode(F.array("centre", "number")).alias("number")).distinct()
    near = marked(signatures.where("positions > 0"), marks(involved, "number"), "number").where("__marked")
    places = near.select("number", "doc", "line_no", *_values(rule)).join(involved, "number", "left_semi").dropDuplicates(["number"])
    places = stored(places, "line-places")
    split = docs.select(F.col(doc_id).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "raw"))
    found = marked(split, marks(places, "doc", "line_no"), "doc", "line_no").where("__marked").join(places, ["doc", "line_no"])
    return stored(found.select("number", _clean("raw").alias("line"), *_values(rule)), "candidate-lines")


def _classes(docs: DataFrame, doc_id: str, text: str, signatures: DataFrame, rule: LineRule) -> DataFrame:
    """``node, component``: the class of every line (its number) that is similar to another one."""
    members = stored(_members(signatures, rule), "line-bands")
    lines = _candidates(docs, doc_id, text, signatures, members, rule)
    classes = connected_components(stored(_central_links(members, lines, rule), "line-links"))
    for step, name in ((_links_to_more_centres, "further-links"), (_links_across, "class-links")):
        links = stored(step(_unsettled(members, classes), lines, rule), name)
        if not links.isEmpty():
            known = classes.select(F.col("node").alias("a"), F.col("component").alias("b"))
            classes = connected_components(known.unionByName(links))
    return classes


def repeated_lines(docs: DataFrame, rule: LineRule = LineRule(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc, line_no`` of every line that repeats an earlier one, exactly or nearly.

    Earlier means a smaller document id, then a smaller line number (from 0).
    Lines of fewer than ``rule.least_chars`` characters count only if they are
    equal, those of fewer than ``rule.least_bytes`` bytes and blank ones never.
    Letter case and outer white space make no difference.
    """
    signatures = stored(_signatures(docs, doc_id, text, rule), "line-signatures")
    classes = _classes(docs, doc_id, text, signatures, rule)
    lines = signatures.select("doc", "line_no", "number", "check")
    equal = lines.groupBy("number", "check").agg(F.min(F.struct("doc", "line_no")).alias("first"), F.count("*").alias("lines"))
    equal = equal.join(classes.withColumnRenamed("node", "number"), "number", "left").where("lines > 1 or component is not null")
    # Lines without a similar one are a class of their own, told apart by both hashes.
    group = F.struct(F.coalesce("component", "number").alias("a"), F.when(F.col("component").isNull(), F.col("check")).alias("b"))
    equal = stored(equal.select("number", "check", "first", group.alias("class")), "equal-lines")
    repeated = equal.join(equal.groupBy("class").agg(F.min("first").alias("kept")), "class").select("number", "check", "kept")
    found = marked(lines, marks(equal, "number"), "number").where("__marked").join(repeated, ["number", "check"])
    return found.where("doc != kept.doc or line_no != kept.line_no").select("doc", "line_no")


def drop_repeated_lines(
    docs: DataFrame, rule: LineRule = LineRule(), doc_id: str = "doc_id", text: str = "text", count: str = "lines_dropped"
) -> DataFrame:
    """``docs`` with every repeated line cut from ``text``, and the number of them for each row, named ``count``.

    Of each class of similar lines the first stays where it is. All rows are
    returned; a text of repeated lines only becomes empty, a null text stays
    null, and an empty table stays empty. ``doc_id`` must be unique and not
    null. Other columns pass through; one named like ``count`` is replaced.
    """
    repeats = repeated_lines(docs, rule, doc_id, text)
    dropped = repeats.groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line_no").alias("__dropped"))
    dropped = stored(dropped, "dropped-lines")
    columns = [c for c in docs.columns if c != count]
    # Only texts that lose lines are moved to them.
    split = marked(docs.select(*(f"`{c}`" for c in columns)), marks(dropped, "__doc"), doc_id)
    joined = split.where("__marked").join(dropped, F.col(doc_id) == F.col("__doc"), "left")
    kept = F.expr(f"array_join(filter(split(`{text}`, '\\n'), (line, i) -> not array_contains(__dropped, i)), '\\n')")
    cut = F.when(F.col("__dropped").isNull(), F.col(text)).otherwise(kept)
    changed = joined.select(
        *(cut.alias(c) if c == text else F.col(f"`{c}`") for c in columns), F.coalesce(F.size("__dropped"), F.lit(0)).alias(count)
    )
    return split.where("not __marked").select(*(f"`{c}`" for c in columns), F.lit(0).alias(count)).unionByName(changed)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the lines removed that repeat an earlier line of any document."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents"))
