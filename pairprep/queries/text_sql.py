"""DuckDB SQL expressions equivalent to the text functions, used by the sibling SQL modules."""

import html
import html.entities

from pairprep.functions.missing import NA_VALUES


def _literal(value: str | int) -> str:
    return (
        str(value) if isinstance(value, int) else "'" + value.replace("'", "''") + "'"
    )


def _map(entries: dict) -> str:
    keys, values = (
        ", ".join(map(_literal, elements)) for elements in (entries, entries.values())
    )
    return f"map([{keys}], [{values}])"


_NAMED_ENTITIES = _map(html.entities.html5)
_LOW_NUMERIC_ENTITIES = _map(
    {code_point: html.unescape(f"&#{code_point};") for code_point in range(160)}
)
_WHITESPACE = r"[\x09-\x0D\x1C-\x1F\x85\p{Z}]"
_NUMERIC_ENTITY_PATTERN = "^#([0-9]+|[xX][0-9a-fA-F]+);?"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:·‘’"


def na_to_null(text: str) -> str:
    na_literals = ", ".join(map(_literal, NA_VALUES))
    return f"CASE WHEN {text} NOT IN ({na_literals}) THEN {text} END"


def html_unescape(text: str) -> str:
    digits = f"regexp_extract(part, '{_NUMERIC_ENTITY_PATTERN}', 1)"
    code_point = f"coalesce(TRY_CAST('0' || {digits} AS UINTEGER), 0)::BIGINT"
    character = f"""list_transform([{code_point}], lambda n: CASE
        WHEN n < 160 THEN {_LOW_NUMERIC_ENTITIES}[n::INT]
        WHEN n > 1114111 OR n BETWEEN 55296 AND 57343 THEN chr(65533)
        WHEN n BETWEEN 64976 AND 65007 OR n & 65534 = 65534 THEN ''
        ELSE chr(n::INT) END)[1]"""
    longest_match_expr = f"""list_any_value(list_transform(
        range(length(regexp_extract(part, '^[A-Za-z0-9]{{0,32}};?')), 1, -1),
        lambda n: {_NAMED_ENTITIES}[part[:n]] || part[n + 1:]))"""
    return f"""array_to_string(list_transform(string_split({text}, '&'), lambda part, i: CASE
        WHEN i = 1 THEN part
        WHEN regexp_matches(part, '{_NUMERIC_ENTITY_PATTERN}')
            THEN {character} || regexp_replace(part, '{_NUMERIC_ENTITY_PATTERN}', '')
        ELSE coalesce({longest_match_expr}, '&' || part) END), '')"""


def strip_tags(text: str) -> str:
    return rf"regexp_replace({text}, '<[^>\n]*>', '', 'g')"


def collapse_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '{_WHITESPACE}+', ' ', 'g')"


def strip_edges(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE}+|{_WHITESPACE}+$', '', 'g')"


def lowercase(text: str) -> str:
    """Lowercase text, handling dotted I and final sigma first as DuckDB maps letters one to one."""
    ignorable_pattern = f"[{_CASE_IGNORABLE}]*"
    final_sigma_pattern = f"([{_CASED}]{ignorable_pattern})Σ({ignorable_pattern}(?:$|[^{_CASED}{_CASE_IGNORABLE}]))"
    return (
        rf"lower(replace(regexp_replace({text}, '{final_sigma_pattern}', '\1ς\2', 'g'), "
        "'İ', 'i' || chr(775)))"
    )


def clean_text(text: str) -> str:
    return strip_edges(collapse_whitespace(strip_tags(html_unescape(text))))


def first_words(text: str, count: int) -> str:
    words = f"string_split({strip_edges(collapse_whitespace(text))}, ' ')"
    return f"array_to_string({words}[:{count}], ' ')"
