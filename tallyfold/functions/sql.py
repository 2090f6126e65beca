"""The token, year and report-line rules as functions for SQL texts.

They are temporary SQL functions with SQL bodies, so Spark plans them like
built-in expressions. :func:`register` makes them known to a session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Name and parameters, result type, and body of each function; comments say what the body computes.
FUNCTIONS = (
    # Line ends as LF, without a final one.
    ("document_text(content STRING)", "STRING", r"regexp_replace(regexp_replace(content, '\r\n?', '\n'), '\n\\z', '')"),
    # The pieces between single spaces, tabs and LFs; trailing empty ones are dropped.
    (
        "tokens(text STRING)",
        "ARRAY<STRING>",
        r"CASE WHEN text != '' AND trim(TRAILING ' \n\t' FROM text) = '' THEN CAST(array() AS ARRAY<STRING>) "
        r"ELSE split(trim(TRAILING ' \n\t' FROM text), '[ \n\t]', -1) END",
    ),
    # The whole number before a date's first dot; other text is an error.
    ("strict_year(day STRING)", "INT", "CAST(substring_index(day, '.', 1) AS INT)"),
    # A date's first four characters, whatever they are.
    ("text_year(day STRING)", "STRING", "substring(day, 1, 4)"),
    # A moment's calendar year in UTC, whatever the session's time zone.
    ("utc_year(moment TIMESTAMP)", "INT", "year(to_utc_timestamp(moment, current_timezone()))"),
    # Lines of the word count's report and values of the yearly high's.
    ("count_line(word STRING, n BIGINT)", "STRING", "word || ' -> ' || CAST(n AS STRING)"),
    ("price_text(price DOUBLE)", "STRING", "'{maxPrice=' || CAST(price AS STRING) || '}'"),
    # How much more often than by chance n of a word's c occurrences are among r of all tokens.
    (
        "log_likelihood(n BIGINT, r BIGINT, c BIGINT, every BIGINT)",
        "DOUBLE",
        "2 * (surplus(n, r / every * c) + surplus(r - n, r / every * (every - c)) "
        "+ surplus(c - n, (every - r) / every * c) + surplus(every - r - c + n, (every - r) / every * (every - c)))",
    ),
)
SURPLUS = ("surplus(seen BIGINT, expected DOUBLE)", "DOUBLE", "CASE WHEN seen = 0 THEN 0 ELSE seen * ln(seen / expected) END")


def register(spark: SparkSession) -> None:
    """Define the functions in a session; doing so again changes nothing."""
    for head, kind, body in (SURPLUS, *FUNCTIONS):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {head} RETURNS {kind} RETURN ({body})")
