"""Text operators: tokens, word counts, indexes and per-file statistics.

Input is a table of text files ``(file_id, path, content)``. Each file is
one row, so tokenising never shuffles; aggregates over words use Spark's
partial aggregation, which collapses frequent words such as "the" inside
each task before the exchange.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyfold.functions.text import (
    adjacent_pairs,
    document_tokens,
    line_count,
    normalize_line_endings,
    split_tokens,
)


def with_tokens(files: DataFrame, keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Files with non-null content and their token arrays (column ``tokens``)."""
    return files.where(F.col("content").isNotNull()).select(*keep, document_tokens(F.col("content")).alias("tokens"))


def tokenize(files: DataFrame) -> DataFrame:
    """One row per token occurrence: ``file_id, pos, word, value`` (value is always 1)."""
    return with_tokens(files).select("file_id", F.posexplode("tokens").alias("pos", "word"), F.lit(1).alias("value"))


def token_rows(files: DataFrame) -> DataFrame:
    """``file_id, word`` for every token occurrence."""
    return with_tokens(files).select("file_id", F.explode("tokens").alias("word"))


def word_count(files: DataFrame, ordered: bool = True) -> DataFrame:
    """``word, count`` over all files; in ascending word order (UTF-8 bytes) when ``ordered``."""
    counts = token_rows(files).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy("word") if ordered else counts


def word_count_report_lines(counts: DataFrame) -> DataFrame:
    """Report lines ``word -> count`` in ascending word order."""
    return counts.select(F.concat(F.col("word"), F.lit(" -> "), F.col("count").cast("string")).alias("line"),
                         "word").orderBy("word").select("line")


def word_count_per_file(files: DataFrame) -> DataFrame:
    """``file_id, word, count``: occurrences of each token within each file."""
    return token_rows(files).groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("count"))


def document_frequency(files: DataFrame) -> DataFrame:
    """``word, files, count``: files containing each token and its total occurrences."""
    per_file = word_count_per_file(files)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("count").cast("bigint").alias("count"))


def tf_idf(files: DataFrame, materialize: bool = True) -> DataFrame:
    """``file_id, word, tf, idf, tfidf`` for every file and distinct token in it.

    tf is the token's share of the file's tokens; idf is ``ln(N / df)`` with
    N the number of files holding at least one token, counted from the
    per-file counts. With ``materialize`` the per-file counts are
    checkpointed (the session's checkpoint folder must be set), so the text
    is read and tokenised once for the three uses. The file's token count
    travels with its rows, so tf needs no join; df is joined on the word.
    """
    tokens = with_tokens(files)
    per_file = tokens.select("file_id", F.size("tokens").alias("n"), F.explode("tokens").alias("word")).groupBy(
        "file_id", "word", "n").agg(F.count(F.lit(1)).alias("c"))
    if materialize:
        per_file = per_file.checkpoint(eager=True)
    n_files = per_file.select(F.count_distinct("file_id")).scalar()
    df = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    joined = per_file.join(df, "word")
    tf = F.col("c") / F.col("n")
    idf = F.log(n_files / F.col("df"))
    return joined.select("file_id", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def top_words(files: DataFrame, k: int = 100) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent tokens (count desc, then word).

    Planned as a per-partition top-k followed by one small merge.
    """
    counts = word_count(files, ordered=False)
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    from pyspark.sql import Window

    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).alias("rank"), "word", "count")


@F.pandas_udf(StringType())
def nfkc(texts: pd.Series) -> pd.Series:
    """Unicode NFKC form of each text (Spark has no built-in normaliser)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t))


# Pieces are split at runs of Unicode White_Space; edge characters outside
# the letter (L), mark (M) and number (N) categories are removed.
_WHITE_SPACE_RUN = "\\p{IsWhite_Space}+"
_EDGE_NON_WORD = "^[^\\p{L}\\p{M}\\p{N}]+|[^\\p{L}\\p{M}\\p{N}]+$"


def normalized_word_count(files: DataFrame) -> DataFrame:
    """``word, count`` with case, Unicode form, spacing and edge punctuation folded away.

    NFKC first (no-break and ideographic spaces become spaces, full-width
    letters become ASCII), then split at White_Space runs, lower-case with the
    full default mapping, strip non-word edge characters, drop empty pieces.
    Only NFKC runs in Python (Arrow-batched). As it never joins characters
    across white space, texts are split and counted first, and only the
    different pieces are normalised and split once more.
    """
    split = files.where(F.col("content").isNotNull()).select(F.explode(F.split("content", _WHITE_SPACE_RUN, -1)).alias("piece"))
    counted = split.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    pieces = counted.select("n", F.explode(F.split(nfkc("piece"), _WHITE_SPACE_RUN, -1)).alias("piece"))
    words = pieces.select("n", F.regexp_replace(F.lower(F.col("piece")), _EDGE_NON_WORD, "").alias("word"))
    return words.where(F.col("word") != F.lit("")).groupBy("word").agg(F.sum("n").alias("count"))


def bigram_count(files: DataFrame) -> DataFrame:
    """``first, second, count`` of adjacent token pairs within each file."""
    t = with_tokens(files)
    return t.select(F.inline(adjacent_pairs(F.col("tokens")))).groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("count"))


def inverted_index(files: DataFrame) -> DataFrame:
    """``word, files, postings``: per word, the files holding it and the token positions.

    Positions are first gathered per (word, file) in parallel; the per-word
    step only concatenates the sorted per-file postings.
    """
    per_file = tokenize(files).groupBy("word", "file_id").agg(F.sort_array(F.collect_list("pos")).alias("positions"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"),
        F.sort_array(F.collect_list(F.struct("file_id", "positions"))).alias("postings"),
    )


def text_file_stats(files: DataFrame) -> DataFrame:
    """Per file: UTF-8 bytes, code points, lines, tokens and distinct tokens; nulls for null content."""
    prepared = files.select("file_id", "content", normalize_line_endings(F.col("content")).alias("norm"))
    prepared = prepared.select("file_id", "content", "norm", split_tokens(F.col("norm")).alias("tokens"))
    present = F.col("content").isNotNull()
    return prepared.select(
        "file_id",
        F.octet_length("content").cast("bigint").alias("bytes"),
        F.char_length("content").cast("bigint").alias("chars"),
        line_count(F.col("norm")).alias("lines"),
        F.when(present, F.size("tokens")).cast("bigint").alias("tokens"),
        F.when(present, F.size(F.array_distinct("tokens"))).cast("bigint").alias("distinct_tokens"),
    )


def word_length_histogram(files: DataFrame) -> DataFrame:
    """``length, tokens``: token occurrences by length in code points."""
    return token_rows(files).groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("tokens"))


def duplicate_files(files: DataFrame, materialize: bool = True) -> DataFrame:
    """``file_id, group_id, copies`` for files whose normalised text equals another file's.

    Texts are keyed by their SHA-256 digest and length, so only 40 bytes per
    file are shuffled; group_id is the smallest file_id sharing the text.
    """
    keyed = files.where(F.col("content").isNotNull()).select(
        "file_id", F.sha2(normalize_line_endings(F.col("content")), 256).alias("digest"))
    if materialize:
        keyed = keyed.checkpoint(eager=True)
    groups = keyed.groupBy("digest").agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)
    return keyed.join(groups, "digest").select("file_id", "group_id", "copies")


def repeated_lines(files: DataFrame) -> DataFrame:
    """``line, files, occurrences`` for non-empty lines found in at least two files."""
    lines = files.where(F.col("content").isNotNull()).select(
        "file_id", F.explode(F.split(normalize_line_endings(F.col("content")), "\n", -1)).alias("line"))
    per_file = lines.where(F.col("line") != F.lit("")).groupBy("line", "file_id").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("line").agg(F.count(F.lit(1)).alias("files"),
                                        F.sum("n").cast("bigint").alias("occurrences")).where(F.col("files") >= 2)


def collocations(pairs: DataFrame, least_count: int = 5, least_score: float = 10.83) -> DataFrame:
    """``first, second, count, score`` of the pairs that stand together more often than by chance.

    ``pairs`` has ``first, second, count``; pairs with an empty word are left
    out. The score is the log-likelihood ratio of the pair's two-by-two table;
    the default limit is its 0.1 percent point.
    """
    pairs = pairs.where("first != '' and second != ''").select("first", "second", F.col("count").alias("n"))
    total = pairs.select(F.sum("n").cast("double")).scalar()
    firsts = pairs.groupBy("first").agg(F.sum("n").cast("double").alias("r"))
    seconds = pairs.groupBy("second").agg(F.sum("n").cast("double").alias("c"))
    frequent = pairs.where(F.col("n") >= least_count).join(firsts, "first").join(seconds, "second").withColumn("total", total)
    n, r, c, all_pairs = (F.col(x) for x in ("n", "r", "c", "total"))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(F.try_divide(observed, expected))).otherwise(0.0)

    score = 2 * (
        part(n, r * c / all_pairs)
        + part(r - n, r * (all_pairs - c) / all_pairs)
        + part(c - n, (all_pairs - r) * c / all_pairs)
        + part(all_pairs - r - c + n, (all_pairs - r) * (all_pairs - c) / all_pairs)
    )
    scored = frequent.where(n > r * c / all_pairs).select("first", "second", n.alias("count"), score.alias("score"))
    return scored.where(F.col("score") >= least_score)
