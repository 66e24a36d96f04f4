"""Edge-case rows for the standard tables. All data, including malformed records, is synthetic."""

import json
from datetime import UTC, datetime, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from pairprep.sources.tables import TABLES
from tests.support.plain import END, FAILED, NOT_FOUND, PAD, START, pad_ids

LARGE_ID = 2**62

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    "Null",
    "none",
    "<NA>",
    "<br>",
    NOT_FOUND,
    FAILED,
    NOT_FOUND + " ",
    "<p>Hello&nbsp;<b>World</b></p>",
    "&amp;lt;b&amp;gt; &lt;b&gt;x",
    "1 < 2 and 3 > 2",
    "a<b\nc>d a<b\rc>d",
    "?a=1&copy=2 &notit; &#128; &#x41 &#0; &#7; &#xFFFE; &#xD800; &bogus; &",
    " A\t\x1c\xa0B\u200b\u2028 ",
    "İSTANBUL ΟΔΟΣ. ΟΔΟΣ.Α ẞ \u212a",
    'say "hi", C:\\new\\ \r\nthere\r',
    "🚀 配置 <|endoftext|>",
    "word " * 600 + "🚀" * 300,
    "x" + "🚀" * 400,
    "the cat sat\non the mat",
]

EDGE_CASE_PAGES = [
    None,
    "",
    "plain text",
    "<article></article><div role=main>m</div>",
    '<div role="main">m</div><ARTICLE>a<br>b &amp;lt;i&amp;gt; </Article>c',
    "<div class='x\n post-content'><div>a</div>b</div>c",
    '<p class="post-content-x">a</p>',
    "<!-- <article> --><script>'<article>'</script><main role = main>NA</main>",
    f"<article>{NOT_FOUND}</article>",
    "<article>cut <a href='x",
]

EDGE_CASE_CSV_BODIES = [
    None,
    "",
    "\n\r\n",
    "\ufeff",
    "input,output",
    "title,content\na,b\n",
    "Input,output\na,b",
    '\ufeffoutput,input,input\r\n"A\r\nb",q,ignored\r\n\r\n"NA",x\r\nshort\r\na,b,c,\r\n',
    'input,output,link,snippet\n<b>,Null,"l ""q""", s \n5" disk,C:\\\n""\n \na,"cut, off\n',
    "\n\ninput,output\nsame,row\nsame,row\nlone\rreturn,&lt;i&gt;",
]


def _make_timestamp(offset_minutes):
    return datetime(2025, 3, 1, 23, 30, tzinfo=UTC) + timedelta(minutes=offset_minutes)


def _make_url(index):
    return f"https://Host{index % 3}.example:80/{index}"


def _make_search_reply(*items):
    return json.dumps(
        {"request": {"items": [{"title": "nested"}]}, "items": list(items)}
    )


def _build_collection_rows():
    hits = [
        {"title": EDGE_CASE_TEXTS[-n], "link": _make_url(n), "snippet": ""}
        for n in range(12)
    ]
    malformed_hits = [
        None,
        3,
        '{"title": "x"}',
        [hits[0]],
        {"title": 7, "link": {"a": [1]}},
        {"link": ""},
    ]
    replies = [
        (1, "a b", _make_timestamp(0), 200, _make_search_reply(*hits)),
        (1, "a b", _make_timestamp(0), 200, _make_search_reply(*hits)),
        (9, "a b", _make_timestamp(-5), 200, _make_search_reply(hits[1])),
        (2, "A B ", _make_timestamp(0), 200, _make_search_reply(hits[4])),
        (
            3,
            "A B ",
            _make_timestamp(0),
            500,
            _make_search_reply(
                *malformed_hits, hits[4], hits[4], {"link": "no scheme"}
            ),
        ),
        (
            4,
            "",
            _make_timestamp(1),
            None,
            _make_search_reply({"meta": {"title": "nested"}, "link": _make_url(5)}),
        ),
        (5, "cut", _make_timestamp(1), 200, _make_search_reply(*hits)[:-9]),
        (6, "cut", _make_timestamp(0), 200, _make_search_reply(*hits)),
        (
            7,
            "~é*+&=%7E",
            _make_timestamp(0),
            200,
            _make_search_reply(hits[0]) + " trailing",
        ),
        (8, "array", _make_timestamp(0), 200, "[{}]"),
        (10, "null", _make_timestamp(0), 200, None),
        (11, "no items", _make_timestamp(0), 200, '{"items": {"title": "x"}}'),
        (LARGE_ID, "unlisted", _make_timestamp(0), 200, _make_search_reply(hits[7])),
    ]
    keywords = ["never searched", None, *(reply[1] for reply in replies[:-1])]
    keyword_file_bodies = [
        json.dumps(keywords, indent=1),
        '["a b"]',
        None,
        "",
        "[]",
        '["a", 1]',
        '["a"',
        "['a']",
    ]
    keyword_file_bodies += ['{"a": ["b"]}', '["a"] x', '"a"', '[["a"]]']
    fetches = [
        (n, _make_url(n), _make_timestamp(n), html, None)
        for n, html in enumerate(EDGE_CASE_PAGES)
    ]
    fetches += [
        fetches[4],
        (20, _make_url(0), _make_timestamp(-9), "<article>older</article>", None),
        (21, _make_url(5), _make_timestamp(-9), None, "timeout"),
        (22, "no scheme", _make_timestamp(0), "<article>tie lost</article>", None),
        (
            LARGE_ID,
            "no scheme",
            _make_timestamp(0),
            "<article>beside an error</article>",
            "",
        ),
    ]
    return {
        "keyword_files": [
            (LARGE_ID - n if n else -1, "a.json", body)
            for n, body in enumerate(keyword_file_bodies)
        ],
        "search_replies": replies,
        "page_fetches": fetches,
        "pages": [
            (n, None if n else "same", html) for n, html in enumerate(EDGE_CASE_PAGES)
        ],
    }


def _build_corpus_rows():
    pairs = [(text, "Fine.") for text in EDGE_CASE_TEXTS] + [
        ("Fine?", text) for text in EDGE_CASE_TEXTS
    ]
    articles = [
        (
            n,
            title,
            EDGE_CASE_TEXTS[n % 5],
            EDGE_CASE_TEXTS[-(n % 7)],
            text,
            _make_timestamp(97 * n * (-1) ** n),
        )
        for n, (title, text) in enumerate(pairs)
    ]
    links = [None, "no scheme", *map(_make_url, (0, 0, 1, 3, 4, 11))]
    articles += [
        (LARGE_ID + n, "Retried", link, None, FAILED, _make_timestamp(0))
        for n, link in enumerate(links)
    ]
    return {
        "legacy_pairs": [
            (n, *pair, "leftover", EDGE_CASE_TEXTS[n % 7])
            for n, pair in enumerate(pairs)
        ],
        "scraped_articles": articles,
        "corpus_files": [
            (LARGE_ID + n, "pairs.csv", body)
            for n, body in enumerate(EDGE_CASE_CSV_BODIES)
        ],
        "documents": list(enumerate(EDGE_CASE_TEXTS)),
    }


def _build_weight_rows():
    rng, rows = np.random.default_rng(0), []
    for model in ("base", "original", "fine_tuned"):
        for token in (START, PAD, END, 5, 13, *range(257, 290)):
            vectors = rng.normal(0, 0.4, (4, 32)).tolist()
            rows.append(
                (len(rows), model, token, *vectors, 11.0 if token == END else 9.0)
            )
    valid_vectors = [[0.5] * 32] * 4
    invalid_rows = [
        (5, [0.0], *valid_vectors[1:], 1.0),
        (13, *valid_vectors, float("nan")),
        (50260, *valid_vectors, 1.0),
    ]
    invalid_rows += [
        (257, *valid_vectors[1:], [invalid] * 32, 1.0)
        for invalid in (None, float("-inf"))
    ]
    rows += [
        (LARGE_ID + n, "original", *row)
        for n, row in enumerate([*invalid_rows, (258, *valid_vectors, 2.0)])
    ]
    return [
        *rows,
        (-1, "original", 259, *valid_vectors, 30.0),
        (-2, "../Knows nothing", -1, *valid_vectors, 1.0),
    ]


def _build_training_rows():
    input_ids = pad_ids([START, 5, 158, 7, END])
    mask = pad_ids([1] * 5, 0)
    labels = [pad_ids([START, 5, n, 50256, END], (PAD, -100)[n % 2]) for n in range(17)]
    features = [(input_ids, mask, label_ids) for label_ids in labels]
    features += [
        (input_ids, mask, [-100] * 512),
        (None, [], input_ids),
        (input_ids, mask[:9], input_ids),
        ([], [], []),
    ]
    features += [
        (pad_ids([invalid]), mask, input_ids) for invalid in (None, -1, -100, 50260)
    ]
    features += [
        (input_ids, pad_ids([invalid], 0), input_ids) for invalid in (None, -1, 255)
    ]
    features += [
        (input_ids, mask, pad_ids([invalid, -100]))
        for invalid in (None, -1, -101, 50260)
    ]
    zero_logits = [0.0] * 50260
    increasing_logits = [n / 8 for n in range(50260)]
    logits = [
        increasing_logits,
        zero_logits,
        zero_logits,
        zero_logits[1:],
        *([invalid, *zero_logits[1:]] for invalid in (None, float("nan"))),
    ]
    checkpoints = [(9 - n, "a", n + 1, weights) for n, weights in enumerate(logits)]
    checkpoints += [
        (LARGE_ID, "A", 1, [1e30] * 50260),
        (20, "broken", 1, [float("-inf"), *zero_logits[1:]]),
    ]
    return {
        "token_features": [
            ((LARGE_ID + n) * (-1) ** n, *arrays) for n, arrays in enumerate(features)
        ],
        "model_checkpoints": checkpoints,
        "model_weights": _build_weight_rows(),
    }


def _build_evaluation_rows():
    examples = [
        (n, EDGE_CASE_TEXTS[-n], text, EDGE_CASE_TEXTS[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    examples += [
        (LARGE_ID + n, "a b c d e f g h i j"[2 * n :], "j i\na b h", "x")
        for n in range(9)
    ]
    predictions = []
    for n, (example_id, question, answer, _) in enumerate(examples):
        predictions += [
            (
                4 * n,
                example_id,
                "original",
                _make_timestamp(0),
                answer if n % 3 else "on the mat\nthe cat",
            ),
            (
                4 * n + 1,
                example_id,
                "original",
                _make_timestamp(n % 3 - 1),
                None if n % 2 else "a b null",
            ),
            (
                4 * n + 2,
                example_id,
                "fine_tuned",
                _make_timestamp(0),
                question if n % 4 else answer,
            ),
        ]
    predictions += [
        *predictions[:4],
        (LARGE_ID, -1, "original", _make_timestamp(0), "unknown example"),
        (LARGE_ID + 1, 23, "Original", _make_timestamp(0), "the mat"),
        (LARGE_ID + 2, 23, "always failing", _make_timestamp(0), None),
    ]
    requests = [
        (LARGE_ID + n, _make_timestamp(13 * n * (-1) ** n), text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    requests += [
        (n, _make_timestamp(-40_000), f"rare prompt {n}" if n % 3 else "hot")
        for n in range(400)
    ]
    return {
        "eval_pairs": [*examples, (-2, "Nobody has\x1canswered this.", "No.", None)],
        "model_predictions": predictions,
        "prompt_requests": requests + requests[:30],
    }


_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}


def write_table(path, table_name, rows):
    """Write rows to a single Parquet file. Values must follow the table schema's column order."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in TABLES[table_name].types.items()
        }
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def build_edge_case_rows():
    return (
        _build_collection_rows()
        | _build_corpus_rows()
        | _build_training_rows()
        | _build_evaluation_rows()
    )


def write_tables(output_dir, rows_by_table):
    for table_name in TABLES:
        write_table(
            output_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
