import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pairprep.llm import arrays
from tests.llm.samples import blank_words, plain_words

TEXTS = st.lists(st.none() | st.text("aZé🚀 \n\0.-"))


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    for separators, reference_split in (
        (arrays.WHITESPACE_BYTES, blank_words),
        (arrays.NON_ALPHANUMERIC, plain_words),
    ):
        words = arrays.split_words(sliced, separators)
        assert arrays.to_list_array(*words).to_pylist() == list(
            map(reference_split, texts)
        )


@given(TEXTS, st.integers(1, 9))
def test_iter_slices_preserves_rows(texts, slice_size):
    chunks = arrays.iter_slices(pa.array(texts, pa.string()), slice_size)
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts


def test_hash_strings_is_sensitive_to_byte_values_and_order():
    values = [
        "a" * size + suffix for size in range(40) for suffix in ("b", "\0", "\0\0")
    ]
    values += ["h" * 8 + "a" * 8 + "b" * 8, "h" * 8 + "b" * 8 + "a" * 8, ""]
    hashes = arrays.hash_strings(pa.array(values * 2)).reshape(2, -1)
    assert len(set(hashes[0])) == len(values) and (hashes[0] == hashes[1]).all()
