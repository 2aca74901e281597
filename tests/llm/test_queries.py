"""Tests for the output columns and digests of the predefined queries, run on the sample tables."""

import hashlib
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import collect_sorted
from tests.llm.test_packing import library_ids
from tests.llm.test_personal_data import strict_spans_by_hand
from tests.llm.test_secret_scan import base_spans_by_hand
from tillwise.llm import queries
from tillwise.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path


@pytest.fixture(scope="module")
def texts(spark, sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in collect_sorted(queries.read(spark, sample_dir, "documents"))
    }


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, sample_dir, texts):
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(resolve_vocabulary_path(queries.SENTENCEPIECE_MODEL))
    )
    encoded = reference_tokenizer.encode(
        list(texts.values()), add_bos=True, add_eos=True
    )
    assert [
        tuple(row.values())
        for row in collect_sorted(queries.sentencepiece_round_trip(spark, sample_dir))
    ] == [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE)),
            sha256(reference_tokenizer.decode(ids).encode()),
            True,
        )
        for doc_id, ids in zip(texts, encoded)
    ]


def test_packed_chunk_checksums(spark, sample_dir, texts):
    token_ids = {
        doc_id: np.array([*library_ids(text), 1], TOKEN_ID_DTYPE)
        for doc_id, text in texts.items()
    }
    chunks = queries.balanced_packing(spark, sample_dir).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, token_ids.values()))
    assert all(
        chunk.ids_crc32
        == zlib.crc32(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        for chunk in chunks
    )


@pytest.mark.parametrize(
    ("query", "by_hand"),
    [
        (queries.personal_data_spans, strict_spans_by_hand),
        (queries.secret_spans, base_spans_by_hand),
    ],
)
def test_span_counts_and_digests(spark, sample_dir, texts, query, by_hand):
    for row, text in zip(
        collect_sorted(query(spark, sample_dir)), texts.values(), strict=True
    ):
        expected_spans = [
            "{kind}:{start}:{end}".format(**span) for span in by_hand(text)
        ]
        assert row["base_sha256"] == sha256(",".join(expected_spans).encode()) and {
            *expected_spans
        } <= {*row["spans"].split(",")}
        counts = {
            name[2:]: value for name, value in row.items() if name.startswith("n_")
        }
        assert counts == {
            kind: sum(span.startswith(kind) for span in expected_spans)
            for kind in counts
        }


def test_quality_classifier_held_out_accuracy(spark, sample_dir):
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(queries.read(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) > 0.93
    )
