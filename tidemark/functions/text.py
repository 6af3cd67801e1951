"""Text expressions: lexical terms, query normalization and chunking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"


def simple_lower(text: Column) -> Column:
    """Lower-case by simple (one-to-one) case mapping.

    Spark's ``lower`` applies full case mapping, which differs from the
    simple mapping in two places: capital dotted I becomes two characters,
    and a word-final capital sigma becomes final sigma. Mapping those two
    first makes the result the simple mapping.
    """
    return F.lower(F.translate(text, "İΣ", "iσ"))


def terms(text: Column) -> Column:
    """Array of lower-cased terms of a text, in order, repeats kept."""
    return F.regexp_extract_all(simple_lower(text), F.lit(TERM_PATTERN), F.lit(0))


def strip_ws(text: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalize_query(text: Column) -> Column:
    """Trim, collapse whitespace runs to one space and lower-case."""
    return F.lower(F.regexp_replace(strip_ws(text), r"\s+", " "))


def chunk_pattern(limit: int) -> str:
    """Regular expression whose successive matches are the chunks of a text.

    From the next non-whitespace character, the whole rest if it fits in
    ``limit`` characters; otherwise the longest piece of at most ``limit``
    characters followed by a blank line, else by a line feed, else by a
    space, else exactly ``limit`` characters. The separator is consumed.
    Java's ``.`` matches one code point, so the limit counts code points.
    """
    if limit < 1:
        raise ValueError("chunk limit must be positive")
    body = rf"\S.{{0,{limit - 1}}}"
    return rf"(?s){body}\z|{body}\n\n|{body}\n|{body} |{body}"


def split_chunks(text: Column, limit: int = 500) -> Column:
    """Array of chunks of at most ``limit`` characters, each trimmed.

    NULL, empty and whitespace-only texts give an empty array.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")),
                                  F.lit(chunk_pattern(limit)), F.lit(0))
    return F.transform(pieces, lambda p: F.regexp_replace(p, r"\s+$", ""))
