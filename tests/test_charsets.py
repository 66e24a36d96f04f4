from pairprep.functions.charsets import decode_page
from pairprep.session import create_small_dataframe

# Synthetic pages, some with incorrect charset labels or invalid bytes.
# Each case is (body, header charset, expected encoding, expected trailing text).
DECODING_CASES = [
    (b"\xef\xbb\xbfcaf\xc3\xa9", "latin1", "utf-8", "café"),
    (b"\xfe\xff\x00\xe9\x00", None, "utf-16be", "é\ufffd"),
    (b"<meta charset=utf-8>\xe4\xe0", " WINDOWS-1251", "windows-1251", "да"),
    (
        b"<meta charset=nonsense><META CharSet = 'ISO-8859-1'/>\x80",
        "rot13",
        "windows-1252",
        "€",
    ),
    (
        b'<meta http-equiv=Content-Type content="text/html; charset=koi8-r">\xc4',
        "",
        "koi8-r",
        "д",
    ),
    (
        b"<!-- <meta charset=gbk> --><p charset=gbk><meta content='charset=gbk'>\xe9",
        None,
        "utf-8",
        "\ufffd",
    ),
    (b" " * 5_000 + b"<meta charset=sjis>\x82\xa0", "\0", "shift_jis", "あ"),
    (b"<meta charset=utf-16>\xc3\xa9", None, "utf-8", "é"),
    (b"", None, "utf-8", ""),
]


def test_decode_page_uses_first_recognized_charset(spark):
    df = create_small_dataframe(
        spark,
        [page[:2] for page in DECODING_CASES] + [(None, "utf-8")],
        "body binary, label string",
    )
    *decoded, null_page = (
        page for (page,) in df.select(decode_page(df.body, df.label)).collect()
    )
    assert null_page is None
    for page, (*_, encoding, suffix) in zip(decoded, DECODING_CASES, strict=True):
        assert (page.encoding, page.html.rpartition(">")[2]) == (encoding, suffix)
