"""Corpus fixture covering a synthetic edge-case dataset, an empty one and the stored datasets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import STORED_DATASETS, stored_dataset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    apply_random_edits,
    generate_text,
)
from tests.support.dataset import ReferenceDataset

_TEXT, _NUMBER = pa.string(), pa.int64()
_SCHEMAS = {
    "documents": {
        "doc_id": _NUMBER,
        "text": _TEXT,
        "lang": _TEXT,
        "score": _TEXT,
        "kept": _TEXT,
    },
    "benchmark": {"item_id": _NUMBER, "text": _TEXT},
    "pages": {"page_id": _NUMBER, "url": _TEXT},
    "conversations": {
        "conv_id": _NUMBER,
        "turn": _NUMBER,
        "role": _TEXT,
        "text": _TEXT,
    },
}


def _edge_case_rows():
    item_text = generate_text(30, "item")
    documents = [
        (generate_text(80 + seed, seed, lang), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    documents += [(text, None) for text in EDGE_CASE_TEXTS]
    documents += [
        documents[0],
        (apply_random_edits(documents[11][0], 1, 0), "en"),
        (f"{generate_text(70, 'own')} {item_text}", "en"),
    ]
    documents += [
        (f"{generate_text(60, 'free')}\nMIT License, GNU General Public License.", None)
    ]
    urls = [
        f"http://{host}/{segment}/7"
        for host in ("a.com", "B.net", "c.org")
        for segment in SYLLABLES
    ]
    turns = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (2, None, None, None),
        (3, 0, "assistant", None),
    ]
    return {
        "documents": [
            (2**62 - 5 + n if n % 2 else -n, *document, "clash", None)
            for n, document in enumerate(documents)
        ],
        "benchmark": [
            (9, item_text),
            (10, item_text),
            (10, item_text),
            (11, None),
            (12, "One, two"),
        ],
        "pages": list(enumerate([None, "", *urls])),
        "conversations": turns + turns[:1],
    }


@pytest.fixture(scope="session", params=["awkward", "empty", *STORED_DATASETS])
def corpus(request, tmp_path_factory):
    if request.param in STORED_DATASETS:
        return stored_dataset(request.param)
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in _edge_case_rows().items():
        records = [
            dict(zip(_SCHEMAS[name], row)) for row in rows if request.param == "awkward"
        ]
        table = pa.Table.from_pylist(records, pa.schema(_SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return ReferenceDataset(data_dir)
