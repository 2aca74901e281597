"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

Each word is split into characters, and every adjacent symbol pair that forms a vocabulary piece is a merge candidate.
The highest-scoring pair is merged (leftmost on ties) and the two resulting pairs are considered as new candidates,
until none remain. Words are deduplicated per batch: short words are merged in vectorised form, one per matrix row, and
long words use a heap each. The sentencepiece library loads the model, normalises the text and verifies the output.
"""

import heapq
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tillwise.llm.batches import (
    pack_binary_array,
    unpack_binary_array,
    with_text_udf_columns,
)
from tillwise.llm.tokens import TOKEN_ID_DTYPE

_SPACE_MARKER = "▁"
_NO_PIECE = -1
_MAX_MATRIX_LENGTH = 48
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def with_sentencepiece_tokens(
    df: DataFrame, model_file: str | Path, text_col: str = "text", verify: bool = True
) -> DataFrame:
    """Add `token_ids` (packed as `TOKEN_ID_DTYPE`, including BOS and EOS) and `decoded`, the text they decode to.

    If `verify` is set, `matches_library` indicates whether the sentencepiece library produces the same ids and decoded
    text; otherwise it is null. It is false where BPE merges are not enough: unigram models and user-defined symbols.

    Null text is treated as empty and yields only BOS and EOS. Rows are encoded independently and without truncation,
    so duplicate rows are preserved. No shuffle is required.
    """
    model = SentencePieceModel(Path(model_file).read_bytes())

    def round_trip(texts: list[str]) -> tuple[list, ...]:
        encoded = model.encode(texts)
        decoded = [model.decode(ids) for ids in encoded]
        matches_library = (
            model.library_agrees(texts, encoded, decoded)
            if verify
            else [None] * len(texts)
        )
        return [ids.tobytes() for ids in encoded], decoded, matches_library

    return with_text_udf_columns(
        df,
        text_col,
        round_trip,
        "token_ids binary, decoded string, matches_library boolean",
    )


class MergeTable:
    """BPE merge lookup. A symbol is a piece id, or `size` plus the code point of an out-of-vocabulary character."""

    def __init__(self, vocab: dict[str, int], scores: list[float]) -> None:
        self.size = len(scores)
        self._characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        symbols = {
            character: self.size + ord(character)
            for piece in vocab
            for character in piece
        } | vocab
        self._spelt = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        self._pairs = pd.Index(list(self._spelt), dtype=np.int64)
        # Both lookup arrays end with a sentinel entry for `_NO_PIECE`.
        self._piece_of_pair = np.array([*self._spelt.values(), _NO_PIECE], np.int32)
        self._scores = np.array([*scores, -np.inf], np.float32)

    def apply(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to the words delimited by `offsets` and return the merged symbols and new offsets."""
        symbol_lookup = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        symbol_lookup[list(self._characters)] = list(self._characters.values())
        symbols = symbol_lookup[code_points]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        merged = np.full_like(symbols, _NO_PIECE)
        self._merge_in_matrix(symbols, starts, lengths, merged)
        for word_idx in np.flatnonzero(lengths > _MAX_MATRIX_LENGTH):
            word_slice = slice(offsets[word_idx], offsets[word_idx + 1])
            merged[word_slice] = self._merge_with_heap(symbols[word_slice].tolist())
        remaining_indices = np.flatnonzero(merged != _NO_PIECE)
        return merged[remaining_indices], np.searchsorted(remaining_indices, offsets)

    def _pieces_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._piece_of_pair[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_in_matrix(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Merge short words in batches of equal length, longest first.

        Each step merges one pair per word and carries the shortened words into the next batch.
        """
        active_starts = np.empty(0, np.int64)
        words = np.empty((0, _MAX_MATRIX_LENGTH + 2), np.int32)
        candidates = words[:, 1:]
        for length in range(_MAX_MATRIX_LENGTH, 0, -1):
            new_starts = starts[lengths == length]
            padded = np.pad(
                symbols[new_starts[:, None] + np.arange(length)],
                ((0, 0), (1, 1)),
                constant_values=_NO_PIECE,
            )
            active_starts = np.concatenate([active_starts, new_starts])
            words = np.vstack([words, padded])
            candidates = np.vstack(
                [candidates, self._pieces_of(padded[:, :-1], padded[:, 1:])]
            )

            best_idx = self._scores[candidates].argmax(axis=1)
            piece_ids = candidates[np.arange(len(best_idx)), best_idx]
            can_merge = piece_ids != _NO_PIECE
            out[active_starts[~can_merge, None] + np.arange(length)] = words[
                ~can_merge, 1:-1
            ]

            keep_mask = can_merge[:, None] & (
                np.arange(length + 2) != best_idx[:, None]
            )
            words = words[keep_mask].reshape(-1, length + 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(-1, length)
            active_starts = active_starts[can_merge]
            best_idx = best_idx[can_merge]
            piece_ids = piece_ids[can_merge]
            row_idx = np.arange(len(best_idx))
            words[row_idx, best_idx] = piece_ids
            candidates[row_idx, best_idx - 1] = self._pieces_of(
                words[row_idx, best_idx - 1], piece_ids
            )
            candidates[row_idx, best_idx] = self._pieces_of(
                piece_ids, words[row_idx, best_idx + 1]
            )

    def _merge_with_heap(self, word: list[int]) -> list[int]:
        """Merge one word using a priority queue, leaving `_NO_PIECE` at positions vacated by merges."""
        symbols = [_NO_PIECE, *word, _NO_PIECE]
        prev_idx = list(range(-1, len(word) + 1))
        next_idx = list(range(1, len(word) + 3))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            piece_id = self._spelt.get(symbols[left] << 32 | symbols[right])
            if piece_id is not None:
                heapq.heappush(
                    heap,
                    (
                        -self._scores.item(piece_id),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        piece_id,
                    ),
                )

        for position in range(1, len(word)):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, left_symbol, right_symbol, piece_id = heapq.heappop(heap)
            if symbols[left] == left_symbol and symbols[right] == right_symbol:
                symbols[left], symbols[right] = piece_id, _NO_PIECE
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left], left)
                push_candidate(left, next_idx[left])
        return symbols[1:-1]


class SentencePieceModel:
    """Encodes and decodes text using the vocabulary of a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(processor.get_piece_size()))
        vocab, self._byte_ids, surfaces = {}, {}, []
        for piece_id, piece in zip(piece_ids, processor.id_to_piece(piece_ids)):
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
                vocab[piece] = piece_id
        self._merges = MergeTable(vocab, processor.get_score(piece_ids))
        self._surfaces = np.array(surfaces, object)
        self._is_control = np.array([not surface for surface in surfaces])
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._word_starts = {
            piece_id
            for piece, piece_id in vocab.items()
            if adds_dummy_prefix and piece.startswith(_SPACE_MARKER)
        }
        self._pieces_span_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocab
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Encode each text as token ids, adding BOS and EOS if the model defines them."""
        normalised = [self._library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalised).encode("utf-32-le"), np.uint32)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        word_offsets = self._word_offsets(code_points, text_offsets)

        words = pack_binary_array(code_points, word_offsets).dictionary_encode()
        encoded_words = self._ids_of(
            *self._merges.apply(*unpack_binary_array(words.dictionary, np.uint32))
        )
        ids, id_offsets = unpack_binary_array(
            encoded_words.take(words.indices), TOKEN_ID_DTYPE
        )
        bounds = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return [self._finished(ids[start:end]) for start, end in pairwise(bounds)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text, skipping control tokens and replacing each invalid UTF-8 byte with U+FFFD."""
        is_control = self._is_control[ids]
        runs = np.split(self._surfaces[ids], np.flatnonzero(is_control))
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        return (
            text[1:]
            if text and int(ids[is_control.argmin()]) in self._word_starts
            else text
        )

    def library_agrees(
        self, texts: list[str], encoded: list[np.ndarray], decoded: list[str]
    ) -> list[bool]:
        """Return whether each text's ids and decoded output match those of the sentencepiece library."""
        processor = self._library
        expected = processor.encode(
            texts,
            add_bos=processor.bos_id() >= 0,
            add_eos=processor.eos_id() >= 0,
            num_threads=1,
        )
        results = zip(encoded, decoded, expected)
        return [
            ids.tolist() == expected_ids and text == processor.decode(expected_ids)
            for ids, text, expected_ids in results
        ]

    def _word_offsets(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets no piece can span: text boundaries and, for most vocabularies, starts of space runs."""
        is_boundary = np.zeros(len(code_points) + 1, bool)
        if not self._pieces_span_words:
            is_space = code_points == ord(_SPACE_MARKER)
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
        """Return each word's token ids. Out-of-vocabulary characters use byte fallback if available, otherwise UNK."""
        vocab_size = self._merges.size
        is_oov = symbols >= vocab_size
        oov_code_points, oov_indices = np.unique(
            symbols[is_oov] - vocab_size, return_inverse=True
        )
        symbols[is_oov] = vocab_size + oov_indices
        fallback_ids = [
            [
                self._byte_ids.get(byte, self._library.unk_id())
                for byte in chr(code).encode()
            ]
            for code in oov_code_points
        ]
        id_lookups = [
            pack_binary_array(
                np.arange(vocab_size, dtype=TOKEN_ID_DTYPE), np.arange(vocab_size + 1)
            ),
            pa.array(
                [np.array(ids, TOKEN_ID_DTYPE).tobytes() for ids in fallback_ids],
                pa.large_binary(),
            ),
        ]
        ids, id_offsets = unpack_binary_array(
            pa.concat_arrays(id_lookups).take(symbols), TOKEN_ID_DTYPE
        )
        return pack_binary_array(ids, id_offsets[offsets])

    def _finished(self, ids: np.ndarray) -> np.ndarray:
        """Add BOS and EOS ids and collapse consecutive UNK ids into one."""
        sequence = np.concatenate(
            [[self._library.bos_id()], ids, [self._library.eos_id()]]
        )
        is_unknown = sequence == self._library.unk_id()
        return sequence[
            (sequence >= 0) & ~(is_unknown & np.roll(is_unknown, 1))
        ].astype(TOKEN_ID_DTYPE)


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
