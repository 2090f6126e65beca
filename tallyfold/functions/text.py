"""Text normalisation and tokenising rules as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only token separators: space, line feed and tab.
TOKEN_SEPARATORS = " \n\t"
TOKEN_SEPARATOR_PATTERN = "[ \n\t]"


def normalize_line_endings(text: Column) -> Column:
    """Turn every CRLF and every remaining lone CR into LF, then drop one final LF.

    Nothing else changes: no trimming, case folding or Unicode normalisation.
    ``\\z`` anchors at the true end of the text (``$`` would also match before
    a final line terminator).
    """
    unified = F.regexp_replace(text, "\r\n?", "\n")
    return F.regexp_replace(unified, "\n\\z", "")


def split_tokens(text: Column) -> Column:
    """Split a normalised text into its tokens.

    Tokens are the pieces between single separators, so ``n`` adjacent
    separators enclose ``n - 1`` empty tokens. Leading and inner empty tokens
    are kept and trailing ones dropped. An empty text yields one empty token;
    a text made only of separators yields none. Null text yields null.
    """
    stripped = F.rtrim(text, F.lit(TOKEN_SEPARATORS))
    only_separators = (stripped == F.lit("")) & (text != F.lit(""))
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, TOKEN_SEPARATOR_PATTERN, -1)
    )


def document_tokens(content: Column) -> Column:
    """Tokens of a raw file content: line endings normalised, then split."""
    return split_tokens(normalize_line_endings(content))


def line_count(normalized: Column) -> Column:
    """Lines of a normalised text: 0 when empty, else its LF count plus one."""
    lf = F.length(normalized) - F.length(F.regexp_replace(normalized, "\n", ""))
    return F.when(normalized == F.lit(""), F.lit(0)).otherwise(lf + 1).cast("bigint")


def shingle_hashes(tokens: Column, width: int) -> Column:
    """64-bit hashes of every run of ``width`` consecutive tokens.

    Built from ``width`` offset slices zipped together, so the token array is
    never referenced inside a lambda (Spark would otherwise inline the whole
    tokenising expression into the per-element function). Empty when there
    are fewer than ``width`` tokens.
    """
    n = F.size(tokens)
    runs = F.arrays_zip(*[F.slice(tokens, k + 1, F.greatest(n - k, F.lit(1))) for k in range(width)])
    hashed = F.transform(F.slice(runs, 1, F.greatest(n - (width - 1), F.lit(1))), lambda r: F.xxhash64(r))
    return F.when(n >= width, hashed).otherwise(F.array().cast("array<bigint>"))


def adjacent_pairs(tokens: Column) -> Column:
    """``(first, second)`` structs for tokens at positions i and i+1; empty below two tokens."""
    n = F.size(tokens)
    zipped = F.arrays_zip(tokens.alias("first"), F.slice(tokens, 2, F.greatest(n - 1, F.lit(1))).alias("second"))
    pairs = F.slice(zipped, 1, F.greatest(n - 1, F.lit(1)))
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<struct<first:string,second:string>>"))
