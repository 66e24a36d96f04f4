"""Naive reference implementations of the per-row logic, sharing no code with the library."""

import functools
import html
import json
import os
import re
from collections import Counter

import numpy as np
from pandas._libs.parsers import STR_NA_VALUES as MISSING
from tokenizers import Tokenizer

NOT_FOUND = "Article content not found."
FAILED = "Failed to fetch content."
START, PAD, END = 50257, 50258, 50259
METRICS = ("rouge1", "rouge2", "rougeL", "rougeLsum")
HTML_WHITESPACE = "\t\n\f\r "
INLINE_TAGS = set(
    "a abbr acronym b bdo big button cite code dfn em i img input kbd label map object q samp "
    "script select small span strong sub sup textarea time tt var".split()
)


def null_if_missing(text):
    return None if text in MISSING else text


def clean(text):
    cleaned, rest = "", html.unescape(text)
    while "<" in rest:
        before, _, rest = rest.partition("<")
        inside, closed, after = rest.partition(">")
        is_tag = closed and "\n" not in inside
        cleaned, rest = (
            (cleaned + before, after) if is_tag else (cleaned + before + "<", rest)
        )
    return " ".join((cleaned + rest).split())


def parse_strict_json(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def keywords(body):
    values = parse_strict_json(body)
    if isinstance(values, list) and all(
        isinstance(value, str | None) for value in values
    ):
        return [
            (position, value)
            for position, value in enumerate(values)
            if value is not None
        ]
    return []


def hits(body):
    def get_field(item, name):
        value = item.get(name) if isinstance(item, dict) else None
        if isinstance(value, str | None):
            return value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    response = parse_strict_json(body)
    items = response.get("items") if isinstance(response, dict) else None
    if not isinstance(items, list):
        return []
    return [
        tuple(get_field(item, name) for name in ("title", "link", "snippet"))
        for item in items
    ]


def host(url):
    return re.split("[/?#:]", url.partition("://")[2])[0].lower()


def _skip_while(page, pos, predicate):
    while pos < len(page) and predicate(page[pos]):
        pos += 1
    return pos


def _parse_tag(page, pos):
    """Parse the tag name and attributes at ``pos`` and find its end; name is None if truncated."""
    end = _skip_while(page, pos, lambda c: c not in HTML_WHITESPACE + "/>")
    name, attributes = page[pos:end].lower(), {}
    while (pos := _skip_while(page, end, lambda c: c in HTML_WHITESPACE + "/")) < len(
        page
    ):
        if page[pos] == ">":
            return name, attributes, pos + 1
        end = _skip_while(page, pos + 1, lambda c: c not in HTML_WHITESPACE + "/>=")
        key, value = page[pos:end].lower(), ""
        end = _skip_while(page, end, lambda c: c in HTML_WHITESPACE)
        if page.startswith("=", end):
            pos = _skip_while(page, end + 1, lambda c: c in HTML_WHITESPACE)
            if page.startswith(("'", '"'), pos):
                end = _skip_while(page, pos + 1, page[pos].__ne__) + 1
                value = page[pos + 1 : end - 1]
            else:
                end = _skip_while(page, pos, lambda c: c not in HTML_WHITESPACE + ">")
                value = page[pos:end]
        attributes.setdefault(key, html.unescape(value))
    return None, {}, len(page)


def _find_raw_text_end(page, pos, name):
    end_tags = [f"</{name}{delimiter}" for delimiter in HTML_WHITESPACE + "/>"]
    while pos < len(page) and page[pos : pos + len(name) + 3].lower() not in end_tags:
        pos += 1
    return pos


def tokenize_html(page):
    """Yield HTML5 tokens: ("text", text), ("start", name, attributes) and ("end", name)."""
    pos = 0
    while pos < len(page):
        opening = re.compile(r"<(?:!--|/?[a-zA-Z]|[!?]|/.)", re.DOTALL).search(
            page, pos
        )
        yield "text", html.unescape(page[pos : opening.start() if opening else None])
        if not opening:
            return
        pos = opening.start()
        if opening[0] == "<!--":
            ends = [(page.find("-->", pos + 2), 3), (page.find("--!>", pos + 4), 4)]
            pos = min(
                (index + size for index, size in ends if index >= 0), default=len(page)
            )
        elif re.fullmatch("</?[a-zA-Z]", opening[0]):
            name, attributes, pos = _parse_tag(page, opening.end() - 1)
            if name and opening[0][1] == "/":
                yield "end", name
            elif name:
                yield "start", name, attributes
                if name in ("script", "style", "title", "textarea"):
                    text = page[pos : (pos := _find_raw_text_end(page, pos, name))]
                    yield "text", (
                        text if name in ("script", "style") else html.unescape(text)
                    )
        else:
            pos = page.find(">", pos) + 1 or len(page)


@functools.cache
def article(page):
    """Return the selector and text of a page's article container, or (None, None) if absent."""
    selectors = {
        "article": lambda name, attrs: name == "article",
        "class": lambda _, attrs: "post-content"
        in re.split(f"[{HTML_WHITESPACE}]", attrs.get("class", "")),
        "role": lambda _, attrs: attrs.get("role") == "main",
    }
    tokens = list(tokenize_html(page))
    for selector, matches in selectors.items():
        for index, token in enumerate(tokens):
            if token[0] == "start" and matches(*token[1:]):
                return selector, _text(tokens[index:])
    return None, None


def _text(tokens):
    lines, depth = [""], 0
    for kind, value, *_ in tokens:
        if kind == "text":
            lines[-1] += value
            continue
        if value == tokens[0][1]:
            depth += 1 if kind == "start" else -1
        if depth == 0:
            break
        if value not in INLINE_TAGS:
            lines.append("")
    normalized = (
        re.sub(f"[{HTML_WHITESPACE}]+", " ", line).strip(" ") for line in lines
    )
    return "\n".join(line for line in normalized if line)


def parse_csv_rows(body):
    body = (body or "").removeprefix("\ufeff")
    rows, row, state, pos = [], None, "start", 0
    while pos < len(body):
        character, pos = body[pos], pos + 1
        if state == "quoted":
            if character != '"':
                row[-1] += character
            elif body.startswith('"', pos):
                row[-1], pos = row[-1] + '"', pos + 1
            else:
                state = "plain"
        elif character == "\n":
            row, state = None, "start"
        elif not body.startswith("\r\n", pos - 1):
            if row is None:
                rows.append(row := [""])
            if character == ",":
                row.append("")
                state = "start"
            elif character == '"' and state == "start":
                state = "quoted"
            else:
                row[-1], state = row[-1] + character, "plain"
    return rows


def corpus_file(body):
    """Return a file's status, accepted records and rejected record count."""
    header, *rows = parse_csv_rows(body) or [None]
    if header is None or not {"input", "output"} <= set(header):
        return "empty" if header is None else "bad_header", [], 0
    row_dicts = [
        dict(reversed(list(zip(header, row))))
        for row in rows
        if len(row) <= len(header)
    ]
    columns = ("input", "output", "link", "snippet")
    records = [
        tuple(null_if_missing(fields.get(name)) for name in columns)
        for fields in row_dicts
    ]
    return "ok", records, len(rows) - len(records)


@functools.cache
def _load_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def encode(text):
    return _load_tokenizer().encode(text, add_special_tokens=False).ids


def decode(ids):
    if ids is None:
        return None
    return _load_tokenizer().decode(
        [token for token in ids if token is not None and 0 <= token <= 50255]
    )


def encode_with_special_tokens(text):
    return [START, *encode(text)[:510], END]


def pad_ids(ids, pad_id=PAD):
    return ids + [pad_id] * (512 - len(ids))


def features(question, answer, label_pad_id=PAD):
    mask = pad_ids([1] * len(encode_with_special_tokens(question)), 0)
    return (
        pad_ids(encode_with_special_tokens(question)),
        mask,
        pad_ids(encode_with_special_tokens(answer), label_pad_id),
    )


def first_words(text, count):
    return " ".join(text.split()[:count])


def words(text):
    return re.findall("[a-z0-9]+", text.lower())


def find_lcs_positions(target, prediction):
    """Return the target positions of the LCS by backtracking through the full DP table."""
    table = np.zeros((len(target) + 1, len(prediction) + 1), np.int32)
    predicted = np.array(prediction, dtype=object)
    for i, token in enumerate(target):
        best = np.maximum(table[i, 1:], table[i, :-1] + (predicted == token))
        table[i + 1, 1:] = np.maximum.accumulate(best)
    i, j, positions = len(target), len(prediction), []
    while i and j:
        if target[i - 1] == prediction[j - 1]:
            i, j = i - 1, j - 1
            positions.append(i)
        elif table[i, j - 1] > table[i - 1, j]:
            j -= 1
        else:
            i -= 1
    return positions


def _compute_scores(hit_count, pred_count, target_count):
    if hit_count == 0:
        return 0, 0.0, 0.0, 0.0
    precision = hit_count / pred_count
    recall = hit_count / target_count
    return hit_count, precision, recall, 2 * precision * recall / (precision + recall)


@functools.cache
def rouge(prediction, target):
    """Return the hit count, precision, recall and F-measure for each ROUGE metric."""
    pred_tokens = words(prediction)
    target_tokens = words(target)
    scores = {}
    for n in (1, 2):
        a, b = (
            Counter(tuple(t[i : i + n]) for i in range(len(t) - n + 1))
            for t in (pred_tokens, target_tokens)
        )
        scores[f"rouge{n}"] = _compute_scores((a & b).total(), a.total(), b.total())
    scores["rougeL"] = _compute_scores(
        len(find_lcs_positions(target_tokens, pred_tokens)),
        len(pred_tokens),
        len(target_tokens),
    )
    lcs_counts = Counter()
    pred_lines = [words(line) for line in prediction.split("\n")]
    for line in map(words, target.split("\n")):
        lcs_counts.update(
            line[i]
            for i in {
                i
                for pred_line in pred_lines
                for i in find_lcs_positions(line, pred_line)
            }
        )
    scores["rougeLsum"] = _compute_scores(
        (lcs_counts & Counter(pred_tokens)).total(),
        len(pred_tokens),
        len(target_tokens),
    )
    return scores
