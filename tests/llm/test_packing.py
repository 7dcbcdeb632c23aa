from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stagelift.llm.grouping_search import Island
from stagelift.llm.packing import SearchConfig, assemble_sequences, pack
from stagelift.llm.tokenizing import TOKEN_DTYPE, Encoder, tokenize_and_chunk
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose

FRAGMENTS = [
    "It",
    "'s",
    "'S",
    "'",
    "J",
    "̌",
    " ",
    "\n",
    "\t",
    ".",
    "1",
    "É",
    "Σ",
    "😀",
    "\x1c",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    encoder = Encoder.load(request.param)
    assert encoder.works_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(encoder.definition)


def generate_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets that exactly fill ``n_bins`` bins of capacity 100, an optimum best fit misses."""
    rng = np.random.default_rng(1)
    first = rng.integers(36, 48, n_bins)
    second = rng.integers(25, 29, n_bins)
    return np.concatenate((first, second, 100 - first - second))


def assert_gapless(rows, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS + SPECIAL_TOKENS))), st.text())
def test_token_ids_match_reference_tokenizer(encoders, fragments, random_text):
    encoder, tokenizer = encoders
    texts = [*map("".join, fragments), random_text]
    token_ids = [
        np.frombuffer(encoded, TOKEN_DTYPE).tolist()
        for encoded in encoder.encode(pa.array(texts))
    ]
    assert token_ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark, encoders):
    encoder, tokenizer = encoders
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_prose(n, 3 * n) for n in range(40)),
    ]
    packed_df = pack(
        tokenize_and_chunk(documents(spark, texts), encoder, 64, 7),
        64,
        SearchConfig(shard_pieces=20),
    )
    chunks = packed_df.collect()
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )

    assert_gapless(chunks, 64)
    restored_tokens = [[] for _ in texts]
    for row in sorted(chunks, key=lambda row: row.piece):
        assert row.start == len(restored_tokens[row.doc_id]) == 64 * row.piece
        sequence = np.frombuffer(sequences[row.sequence_id], TOKEN_DTYPE)
        restored_tokens[row.doc_id] += sequence[
            row.offset : row.offset + row.length
        ].tolist()
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored_tokens == [[*encoding.ids, 7] for encoding in encodings]


def test_genetic_search_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(30)
    [greedy_packing] = Island(lengths, 100, np.random.default_rng(0)).found(1)
    chunks_df = spark.createDataFrame(pa.table({"length": lengths}))
    packed_df = pack(chunks_df, 100, SearchConfig(population=12, children=400))
    assert 30 <= assert_gapless(packed_df.collect(), 100) <= 31 < greedy_packing.max()
    assert sorted(packed_df.collect()) == sorted(packed_df.alias("again").collect())


@settings(max_examples=60)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_produces_valid_packing(lengths, seed):
    island = Island(np.array(lengths), 20, np.random.default_rng(seed))
    child = island.cross(*island.found(2))
    assert set(child) == set(range(child.max() + 1))
    assert island.loads(child).max() <= 20


def test_pack_accepts_null_lengths_and_rejects_oversized_chunks(spark):
    chunks_df = spark.createDataFrame(
        [(5, 1)] * 4 + [(None, 1), (10, 1)], "length int, offset int"
    )
    assert assert_gapless(pack(chunks_df, 10).collect(), 10) == 3
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks_df, 9)
