from collections import Counter

import numpy as np
import pyarrow as pa

from pairprep.llm import arrays, key_counts


def test_partial_counts_are_correct_per_kind_when_table_overflows(monkeypatch):
    monkeypatch.setattr(key_counts, "_TABLE_KEYS", 3)
    batches = (pa.record_batch({"text": [text]}) for text in ("aab", "bcd", "", "da"))
    key_extractors = (
        lambda texts: arrays.flatten_to_bytes(texts)[0].astype(np.int64),
        lambda texts: arrays.flatten_to_bytes(texts)[0].astype(np.int64)[:1],
    )
    counts_by_kind = [Counter(), Counter()]
    for batch in key_counts._partial_counts(batches, key_extractors):
        for row in batch.to_pylist():
            counts_by_kind[row["kind"]][row["key"]] += row["count"]
    assert counts_by_kind == [Counter(b"aabbcdda"), Counter(b"abd")]
