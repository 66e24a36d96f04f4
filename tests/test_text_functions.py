import html
import sys
from datetime import UTC, date, datetime
from urllib.parse import quote

from pairprep.functions import missing, text, times
from pairprep.operators.corpus import nullify_missing_values
from pairprep.session import create_small_dataframe
from tests.support import plain
from tests.support.compare import apply
from tests.support.samples import generate_random_strings

FRAGMENTS = [
    *"<>&;#x1aB \n\r\t\x1c\x85\xa0\u2028\u200b\0$\\",
    *"&lt; &gt &amp; &#10; &not".split(),
]

CLEANING_CASES = {
    "<p>Hello&nbsp;<b>World</b></p>": "Hello World",
    "&lt;b&gt;Bold&lt;/b&gt;": "Bold",
    "&amp;lt;b&amp;gt;": "&lt;b&gt;",
    "1 < 2 and 3 > 2": "1 2",
    "<p>a</p><p>b</p>": "ab",
    "a<b\nc>d": "a<b c>d",
    "a<b\rc>d": "ad",
    "<script>x=1</script>Hi": "x=1Hi",
    "?a=1&copy=2": "?a=1©=2",
    "&#128; &#x41; &bogus;": "€ A &bogus;",
    " A\t\x1c\xa0B ": "A B",
    "<br>": "",
    None: None,
}


def test_clean_text_matches_expected_output(spark):
    assert apply(spark, text.clean_text, CLEANING_CASES) == list(
        CLEANING_CASES.values()
    )


def test_cleaning_matches_python_reference_on_random_text(spark):
    texts = generate_random_strings(FRAGMENTS, 20_000, 12)
    assert apply(spark, text.clean_text, texts) == [
        plain.clean(value) for value in texts
    ]
    assert apply(spark, text.html_unescape, texts) == [
        html.unescape(value) for value in texts
    ]
    assert apply(spark, text.strip_edges, texts) == [value.strip() for value in texts]


def test_collapse_whitespace_matches_python_isspace(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    (collapsed,) = apply(spark, text.collapse_whitespace, ["x".join(characters)])
    assert collapsed[::2] == "".join(
        " " if char.isspace() else char for char in characters
    )


def test_lowercase_uses_full_unicode_case_mapping(spark):
    texts = ["İ", "ΟΔΟΣ ΟΔΟΣ. Σ ΑΣΑ", "ẞ \u212a I"]
    assert apply(spark, text.lowercase, texts) == [value.lower() for value in texts]


def test_cleans_long_character_runs_in_linear_time(spark):
    texts = ["<" * 1_000_000, "a" + " " * 1_000_000 + "b"]
    assert apply(spark, text.clean_text, texts) == [texts[0], "a b"]
    assert apply(spark, text.strip_edges, texts) == texts


def test_decodes_entities_with_thousands_of_digits():
    assert text.decode_entities(f"&#{'9' * 5000}; &#{'0' * 5000}65;") == "\ufffd A"


def test_na_values_match_pandas(spark):
    assert set(missing.NA_VALUES) == plain.MISSING
    cells = ["", "NA", " ", "none", "Null", "NA "]
    df = nullify_missing_values(
        create_small_dataframe(spark, list(zip(cells)), "cell string")
    )
    assert [row.cell for row in df.collect()] == [None, None, *cells[2:]]


def test_time_buckets_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2024)
    ]
    days = apply(spark, times.utc_day, timestamps, kind="timestamp")
    hours = apply(spark, times.utc_hour_start, timestamps, kind="timestamp")
    assert days == [date(1969, 12, 31), date(2024, 12, 31)]
    assert hours == [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]


def test_lowercase_ignores_default_locale(spark):
    icu_locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = icu_locale.getDefault()
    icu_locale.setDefault(icu_locale("tr_TR"))
    try:
        assert apply(spark, text.lowercase, ["INSTALL é İ"]) == ["INSTALL é İ".lower()]
    finally:
        icu_locale.setDefault(original_locale)
