import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.byte_pairs import TextEncoder
from tillwise.llm.differencing import partition_balanced, pack_windows
from tillwise.llm.packing import pack_documents, plan_windows, assemble_sequences
from tillwise.llm.queries import PACKING_TOKENIZER
from tillwise.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path

TOKENIZER_FILE = resolve_vocabulary_path(PACKING_TOKENIZER)
LIBRARY = Tokenizer.from_file(str(TOKENIZER_FILE))
ENCODER = TextEncoder(TOKENIZER_FILE)


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text()
        | st.sampled_from(["<|endoftext|>", "  ", "\n", "'s", "\x1c", "\x85", " the"])
    ).map("".join)
)
def test_token_ids_match_tokenizers_library(text):
    assert ENCODER.encode(text).tolist() == library_ids(text)


def test_encoder_falls_back_to_tokenizers_library(tmp_path):
    long_whitespace = "\n" * 1_100_000
    assert ENCODER.encode(long_whitespace).tolist() == library_ids(long_whitespace)
    lowercase_config = json.loads(TOKENIZER_FILE.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lower.json").write_text(json.dumps(lowercase_config))
    assert TextEncoder(tmp_path / "lower.json").encode(
        "Two Words"
    ).tolist() == library_ids("two words")


def test_differencing_returns_expected_partitions():
    assert [load for load, _ in partition_balanced([8, 7, 6, 5, 4], 2)] == [16, 14]
    assert [
        (load, sorted(items)) for load, items in partition_balanced([8, 7, 6, 5, 4], 3)
    ][2] == (8, [0])
    assert len(pack_windows([8, 7, 6, 5, 4], 16, most_windows=9)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15, most_windows=9)) == 3
    assert pack_windows([8, 7, 6, 5, 4], 15, most_windows=2) is None


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=60), st.sampled_from([0, 0.1, 2]))
def test_plan_windows_covers_each_token_once_within_padding_budget(
    lengths, max_padding
):
    windows = plan_windows(lengths, 32, max_padding)
    packed_tokens = [
        (item, token)
        for window in windows
        for item, start, end in window
        for token in range(start, end)
    ]
    assert sorted(packed_tokens) == [
        (item, token) for item, length in enumerate(lengths) for token in range(length)
    ]
    assert all(
        0 < sum(end - start for _, start, end in window) <= 32 for window in windows
    )
    assert len(windows) <= math.ceil(sum(lengths) / 32) * (1 + max_padding)


def test_documents_are_not_split_when_padding_budget_allows():
    lengths = random.Random(1).choices(range(1, 700), k=1000)
    required_padding = (
        len(pack_windows(lengths, 2048, most_windows=1000))
        / math.ceil(sum(lengths) / 2048)
        - 1
    )
    assert sum(map(len, plan_windows(lengths, 2048, required_padding + 1e-9))) == 1000
    assert sum(map(len, plan_windows(lengths, 2048, 0))) > 1000


@pytest.fixture(scope="module")
def packed(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *[generate_text(seed, seed) for seed in range(300)],
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "start", "shard", "token_ids"
    )
    return (
        texts,
        pack_documents(docs, TOKENIZER_FILE, capacity=256, shard_bytes=200_000).cache(),
    )


def test_segments_reassemble_into_original_documents(packed):
    texts, segments_df = packed
    ids_by_doc = defaultdict(list)
    for segment in sorted(segments_df.collect()):
        assert (segment.start, segment.length * 4) == (
            len(ids_by_doc[segment.doc_id, segment.doc_tokens]),
            len(segment.token_ids),
        )
        ids_by_doc[segment.doc_id, segment.doc_tokens] += np.frombuffer(
            segment.token_ids, TOKEN_ID_DTYPE
        ).tolist()
    assert ids_by_doc == {
        (doc_id, len(ids) + 1): [*ids, 1]
        for doc_id, ids in enumerate(map(library_ids, texts))
    }


def test_sequences_are_contiguous_and_near_capacity(packed):
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed[1]).collect()
    }
    for segment in packed[1].collect():
        assert (
            sequences[segment.sequence_id]
            .token_ids[4 * segment.offset :]
            .startswith(segment.token_ids)
        )
    token_counts = [row.n_tokens for row in sequences.values()]
    assert max(token_counts) <= 256 and np.mean(token_counts) > 0.98 * 256


def test_skewed_doc_id_is_spread_across_shards_without_data_loss(spark):
    segments = pack_documents(
        make_documents_df(spark, ["a"] * 3000, [None] * 3000),
        TOKENIZER_FILE,
        shard_bytes=20_000,
    ).collect()
    assert sum(segment.length for segment in segments) == 6000
    assert (
        max(Counter(segment.sequence_id >> 32 for segment in segments).values()) < 400
    )


def test_empty_input_returns_no_segments(spark):
    assert pack_documents(make_documents_df(spark, []), TOKENIZER_FILE).collect() == []
