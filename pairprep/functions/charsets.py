"""Detect web page encodings and decode them, using the same precedence as browsers."""

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column

from pairprep.functions.markup import start_tags
from pairprep.workers import batch_udf

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
# Standard web encoding names mapped to Python codec names.
_CODECS = {
    **{
        name: name
        for name in ("utf-8", "utf-16le", "utf-16be", "ibm866", "koi8-r", "koi8-u")
    },
    **{
        f"iso-8859-{part}": f"iso8859-{part}"
        for part in (*range(2, 9), 10, *range(13, 17))
    },
    **{
        f"windows-{code_page}": f"cp{code_page}"
        for code_page in (874, *range(1250, 1259))
    },
    **{
        name: name
        for name in ("macintosh", "gbk", "gb18030", "big5", "euc-jp", "iso-2022-jp")
    },
    "shift_jis": "cp932",
    "euc-kr": "cp949",
}
# Charset labels that browsers resolve to a superset of the named encoding.
_ENCODING_SUPERSETS = {
    "ascii": "windows-1252",
    "iso8859-1": "windows-1252",
    "iso8859-9": "windows-1254",
    "iso8859-11": "windows-874",
    "tis-620": "windows-874",
    "gb2312": "gbk",
    "shift_jis": "shift_jis",
    "euc_kr": "euc-kr",
    "utf-16": "utf-16le",
}
_ENCODING_BY_CODEC = {
    codecs.lookup(codec).name: name for name, codec in _CODECS.items()
} | _ENCODING_SUPERSETS
_DECODED_TYPE = pa.struct({"encoding": pa.string(), "html": pa.string()})


def _encoding(label: str | None) -> str | None:
    label = (label or "").strip().lower()
    try:
        return (
            label
            if label in _CODECS
            else _ENCODING_BY_CODEC.get(codecs.lookup(label).name)
        )
    except (LookupError, ValueError):
        return None


def _declared_encodings(content: bytes) -> Iterator[str]:
    for attributes in start_tags(content.decode("latin-1"), "meta"):
        label = attributes.get("charset")
        if label is None and attributes.get("http-equiv", "").lower() == "content-type":
            match = re.search(
                r"""(?i)charset\s*=\s*["']?([^\s"';]+)""", attributes.get("content", "")
            )
            label = match and match[1]
        if encoding := _encoding(label):
            # A declaration readable as single-byte text cannot be UTF-16, so fall back to UTF-8.
            yield "utf-8" if encoding.startswith("utf-16") else encoding


def _decode(content: bytes, header_charset: str | None) -> tuple[str, str]:
    for bom, encoding in _BYTE_ORDER_MARKS.items():
        if content.startswith(bom):
            return encoding, content.removeprefix(bom).decode(
                encoding, errors="replace"
            )
    encoding = _encoding(header_charset) or next(_declared_encodings(content), "utf-8")
    return encoding, content.decode(_CODECS[encoding], errors="replace")


def _decode_batch(contents: pa.Array, header_charsets: pa.Array) -> pa.Array:
    responses = zip(contents.to_pylist(), header_charsets.to_pylist())
    return pa.array(
        [None if resp[0] is None else _decode(*resp) for resp in responses],
        _DECODED_TYPE,
    )


def decode_page(content: Column, header_charset: Column) -> Column:
    """Decode a response body into an ``(encoding, html)`` struct; null input returns null.

    Encoding precedence: byte order mark (stripped from the output), header charset, first ``meta``
    declaration, then UTF-8. Unknown labels are skipped and invalid bytes are replaced with U+FFFD.
    """
    return batch_udf(_decode_batch, "encoding string, html string")(
        content, header_charset
    )
