"""Column expressions for the text rules that every keyword count shares.

All of them are built-in Spark expressions, so text never
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 24 ASCII marks the tokenizer turns into spaces, in ASCII order.
# The other ASCII marks (% & + @ ` { } ~), digits and all non-ASCII
# characters stay inside tokens.
SEPARATOR_MARKS = "!\"#$'()*,-./:;<=>?[\\]^_|"

# The characters that end a token: space, tab, LF, CR and form feed.
# Vertical tab, no-break space and other Unicode spaces do not.
TOKEN_SPLITTERS = " \t\n\r\f"

# The vocabulary counted when a job is given none.
DEFAULT_KEYWORDS = ("education", "politics", "sports", "agriculture")

# A file's first line may start with this mark; it is not part of the text.
BYTE_ORDER_MARK = "\ufeff"


def strip_bom(text: Column) -> Column:
    """Drops one leading U+FEFF, which a file's first line may carry."""
    return F.regexp_replace(text, "\\A" + BYTE_ORDER_MARK, "")


def strip_trailing_cr(text: Column) -> Column:
    """Drops one trailing CR, left on each line of a CRLF file."""
    return F.regexp_replace(text, "\r\\z", "")


def normalize(text: Column) -> Column:
    """Lower-cases a line and turns the 24 separator marks into spaces.

    Lower-casing is per character with no locale, so the result has as many
    characters as the lowered line. A leading byte-order mark is dropped first
    so that it cannot glue itself to the first word.
    """
    return F.translate(F.lower(strip_bom(text)), SEPARATOR_MARKS, " " * len(SEPARATOR_MARKS))


def _spaced(normalized: Column) -> Column:
    # Every splitter becomes a plain space, so the split below needs no regex.
    return F.translate(normalized, "\t\n\r\f", "    ")


def token_pieces(normalized: Column) -> Column:
    """Splits a normalized line on single spaces; empty pieces are not tokens."""
    return F.split(_spaced(normalized), " ")


def token_count(normalized: Column) -> Column:
    """Number of tokens on a normalized line; 0 for null or blank lines."""
    trimmed = F.trim(_spaced(normalized))
    return (
        F.when(normalized.isNull() | (trimmed == ""), F.lit(0))
        .otherwise(F.size(F.split(trimmed, " +")))
        .cast("bigint")
    )


def splits_token(word: Column) -> Column:
    """True when a word holds a character that normalizing or splitting would cut.

    Such a word can never equal a token, so it can never be a keyword.
    """
    marks = "[" + "".join("\\" + c for c in SEPARATOR_MARKS + TOKEN_SPLITTERS) + "]"
    return word.rlike(marks)
