"""Text cleaning expressions. All run in the JVM except entity decoding, which uses a Python UDF."""

import html
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairprep.functions.patterns import zero_or_more_until
from pairprep.workers import map_distinct, sliced_udf

# Python's definition of whitespace: Unicode White_Space plus U+001C-U+001F. Java's \s is narrower.
_WHITESPACE = r"[\p{IsWhite_Space}\x1C\x1D\x1E\x1F]"

_DECIMAL_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def decode_entities(text: str) -> str:
    """Decode HTML5 named and numeric entities in one pass."""
    try:
        return html.unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncating to eight significant digits
        # is safe because such a value is already outside the Unicode range.
        return html.unescape(_DECIMAL_ENTITY.sub(r"&#\1", text))


def _decode_entities_batch(texts: pa.Array) -> pa.Array:
    return map_distinct(
        texts, lambda distinct: [decode_entities(text) for text in distinct]
    )


def html_unescape(text: Column) -> Column:
    """Decode entities once, so ``&amp;lt;`` becomes ``&lt;``. Text without ``&`` skips the UDF."""
    with_ampersand = F.when(F.contains(text, F.lit("&")), text)
    return F.coalesce(
        sliced_udf(_decode_entities_batch, "string")(with_ampersand), text
    )


def strip_tags(text: Column) -> Column:
    """Remove tags, matched non-greedily from ``<`` to ``>`` without crossing a line feed."""
    tag_prefix = "<" + zero_or_more_until(r">\n")
    # The second alternative consumes and preserves an unclosed tag, which keeps the scan linear.
    stripped = F.regexp_replace(text, f"{tag_prefix}>|({tag_prefix})", "$1")
    return F.when(F.contains(text, F.lit("<")), stripped).otherwise(text)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    # Single spaces need no change, and skipping them saves one replacement per word.
    return F.regexp_replace(text, f"{_WHITESPACE}(?:{_WHITESPACE}+|(?<! ))", " ")


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_extract(text, rf"(?s)\A(?>{_WHITESPACE}*)(.*[^{_WHITESPACE}])", 1)


def lowercase(text: Column) -> Column:
    """Apply full, locale-independent Unicode lowercasing."""
    # With the default collation, Spark would lowercase using the JVM's locale.
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def clean_text(text: Column) -> Column:
    """Decode entities, strip tags and normalise whitespace, preserving case.

    Decoding runs first, so escaped markup is also removed.
    """
    return F.trim(collapse_whitespace(strip_tags(html_unescape(text))))


# Ordered steps from raw text to training text, for reports that inspect intermediate results.
CLEANING_STEPS = {
    "unescape": html_unescape,
    "strip_tags": strip_tags,
    "collapse_whitespace": collapse_whitespace,
    "strip_edges": F.trim,
    "lowercase": lowercase,
}
