"""Building blocks for regular expressions that run fast in the JVM.

Java matches a character class of individual Latin-1 characters with one lookup, but uses a chain of
calls for a class with several ranges, which measured up to twenty times slower. The character
classes here therefore list their characters explicitly instead of using ranges.
"""

import string

LETTERS = string.ascii_letters
LOWER_CASE_AND_DIGITS = string.ascii_lowercase + string.digits
CONTROL_CHARACTERS = "".join(rf"\x{code:02X}" for code in range(32))


def zero_or_more_until(delimiters: str) -> str:
    """Match zero or more characters up to the first of ``delimiters``, without backtracking.

    Equivalent to ``[^delimiters]*+``, but Java only has a tight loop for the greedy form.
    """
    return f"(?>[^{delimiters}]*)"


def one_or_more_until(delimiters: str) -> str:
    """Like ``zero_or_more_until``, but match at least one character."""
    return f"(?>[^{delimiters}]+)"
