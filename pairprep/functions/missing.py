"""Sentinel strings that represent missing values."""

from pyspark.sql import Column

# The cell values that pandas reads as missing from a CSV file, quoted or not.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Placeholders for the article text when a page has no main content or could not be fetched.
CONTENT_NOT_FOUND = "Article content not found."
FETCH_FAILED = "Failed to fetch content."


def is_present(text: Column) -> Column:
    """Return true if the text is neither null nor an exact match for one of ``NA_VALUES``."""
    return text.isin(*NA_VALUES).eqNullSafe(False)
