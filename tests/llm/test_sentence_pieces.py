import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm.queries import SENTENCEPIECE_MODEL
from tillwise.llm.sentence_pieces import (
    MergeTable,
    SentencePieceModel,
    with_sentencepiece_tokens,
)
from tillwise.llm.tokens import TOKEN_ID_DTYPE, resolve_vocabulary_path

MODEL_FILE = resolve_vocabulary_path(SENTENCEPIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = SentencePieceModel(MODEL_FILE.read_bytes())


def library_ids(text: str | None) -> list[int]:
    return LIBRARY.encode(text or "", add_bos=True, add_eos=True)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text()
        | st.text(" ▁\nat=-", max_size=200)
        | st.text("thean", min_size=40, max_size=70),
        min_size=1,
    )
)
def test_encode_matches_reference_library(texts):
    assert [ids.tolist() for ids in MODEL.encode(texts)] == list(
        map(library_ids, texts)
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([0, 1, 2, 28_705])
    )
)
def test_decode_matches_reference_library(ids):
    assert MODEL.decode(np.array(ids, TOKEN_ID_DTYPE)) == LIBRARY.decode(ids)


@pytest.mark.parametrize("repeats", [1, 40])
def test_merges_highest_scoring_pair_first_and_leftmost_on_ties(repeats):
    pieces = ["a", "b", "c", "ab", "bc", "aa"]
    merge_table = MergeTable(
        {piece: piece_id for piece_id, piece in enumerate(pieces)},
        [0, 0, 0, -2, -1, -3],
    )
    code_points = np.array([ord(char) for char in "abcaaac" * repeats])
    symbols, _ = merge_table.apply(code_points, np.array([0, len(code_points)]))
    assert [pieces[symbol] for symbol in symbols] == [
        "a",
        "bc",
        "aa",
        "a",
        "c",
    ] * repeats


def test_edge_case_and_long_texts_round_trip_exactly(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400_000), "ab" * 30_000, " " * 5000]
    rows = collect_sorted(
        with_sentencepiece_tokens(
            with_conflicting_columns(
                make_documents_df(spark, texts), "token_ids", "decoded"
            ),
            MODEL_FILE,
        )
    )
    assert [
        np.frombuffer(row["token_ids"], TOKEN_ID_DTYPE).tolist() for row in rows
    ] == list(map(library_ids, texts))
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert {(row["matches_library"], row["odd.name"]) for row in rows} == {
        (True, "extra")
    }


def test_detects_mismatch_with_reference_library():
    (ids,) = MODEL.encode(["two words"])
    matches = MODEL.library_agrees(
        ["two words"] * 3, [ids, ids[1:], ids], ["two words", "two words", "two"]
    )
    assert matches == [True, False, False]


def test_invalid_utf8_decodes_to_replacement_character(spark):
    assert (
        with_sentencepiece_tokens(
            spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), MODEL_FILE
        )
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_sentencepiece_tokens(make_documents_df(spark, []), MODEL_FILE).collect()
        == []
    )
