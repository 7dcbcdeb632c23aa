import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stagelift.llm.arrays import HashIndex, mix64
from stagelift.llm.tasks import SLICE_BYTES, slice_by_bytes
from stagelift.llm.words import TokenizedBatch


@settings(max_examples=200)
@given(st.lists(st.text("ab é😀\n\x00", max_size=12), max_size=6))
def test_tokens_and_offsets_match_regex_tokenization(texts):
    batch = TokenizedBatch(pa.array(["skipped", *texts])[1:])
    expected = [
        (n, m) for n, text in enumerate(texts) for m in re.finditer(r"[^ \n]+", text)
    ]
    indices = np.arange(len(expected))

    assert batch.vocabulary.take(batch.codes).to_pylist() == [
        match[0] for _, match in expected
    ]
    assert batch.owners.tolist() == [n for n, _ in expected]
    assert list(zip(*batch.spans(indices, indices))) == [
        match.span() for _, match in expected
    ]
    assert len(set(batch.hashes)) == len(batch.vocabulary)


def test_hash_index_returns_all_entries_for_duplicate_hash():
    query_indices, entry_indices = HashIndex(mix64(np.array([5, 7, 5]))).find(
        mix64(np.array([9, 5, 7]))
    )
    assert list(zip(query_indices, entry_indices)) == [(1, 0), (1, 2), (2, 1)]


def test_slice_by_bytes_covers_each_text_once_without_splitting():
    texts = pa.array(["a", "b" * 3 * SLICE_BYTES, "", "c" * SLICE_BYTES, "d"])
    batches = [texts[batch_slice] for batch_slice in slice_by_bytes(texts)]
    assert len(batches) == 3
    assert pa.concat_arrays(batches) == texts
