"""Jobs over the text files table: scans, word counts, indexes and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.operators import similarity, sketches
from tallyfold.operators import text as T
from tallyfold.plans.workspace import fresh_path, materialize, shared_dir
from tallyfold.sources.documents import scan_documents as scan
from tallyfold.sources.parts import content_parts, line_index
from tallyfold.sources.reports import replace_report
from tallyfold.sources.tables import read_table, table_path


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder's text files."""
    return read_table(spark, tables_dir, "text_files")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One normalised text per readable file."""
    return scan(text_files(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its file and position."""
    return T.tokenize(text_files(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over all files in ascending word order."""
    return T.word_count(text_files(spark, tables_dir))


def word_count_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write ``word -> count`` lines in word order to ``out``, replacing an earlier report there; return the lines."""
    lines = materialize(T.word_count_report_lines(T.word_count(text_files(spark, tables_dir), ordered=False)))
    out = out or fresh_path(spark, "word-count-report")
    replace_report(lines, out, [table_path(tables_dir, "text_files")])
    return lines


def text_line_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every line of every file starts, in bytes and in tokens; files are read in parts."""
    return line_index(content_parts(text_files(spark, tables_dir)))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts within each file."""
    return T.word_count_per_file(text_files(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files containing each token, and its total count."""
    return T.document_frequency(text_files(spark, tables_dir))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of every token in every file."""
    shared_dir(spark)
    return T.tf_idf(text_files(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred most frequent tokens."""
    return T.top_words(text_files(spark, tables_dir), 100)


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word count ignoring case, Unicode form, spacing characters and edge punctuation."""
    return T.normalized_word_count(text_files(spark, tables_dir))


def bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent token pair counts within files."""
    return T.bigram_count(text_files(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and token positions of every token."""
    return T.inverted_index(text_files(spark, tables_dir))


def text_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and token statistics per file."""
    return T.text_file_stats(text_files(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences by length in code points."""
    return T.word_length_histogram(text_files(spark, tables_dir))


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose normalised text equals another file's."""
    shared_dir(spark)
    return T.duplicate_files(text_files(spark, tables_dir))


def near_duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File pairs whose 5-token shingle sets largely overlap."""
    shared_dir(spark)
    return similarity.near_duplicate_pairs(text_files(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, such as boilerplate, found in at least two files."""
    return T.repeated_lines(text_files(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: token count and estimated distinct tokens."""
    return sketches.approx_distinct_words(text_files(spark, tables_dir))


def heavy_hitter_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens making up at least a thousandth of all tokens."""
    shared_dir(spark)
    return sketches.heavy_hitters(text_files(spark, tables_dir), 0.001)


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token rows as key/value pairs (key = word, value = 1)."""
    return T.tokenize(text_files(spark, tables_dir)).select(F.col("word").alias("key"), "value")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent word pairs that occur far more often than chance would have it, by log-likelihood ratio."""
    return T.collocations(bigram_count(spark, tables_dir))
