"""Encode text to the same token IDs as the `tokenizers` library, without adding special tokens."""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
from tiktoken import Encoding
from tokenizers import Tokenizer

# The regex that byte-level BPE uses to split text into words before applying merges.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# In a byte-level BPE vocabulary, these bytes map to themselves and the rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {
    0x100 + index: byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}


class TextEncoder:
    """Encoder for a tokenizer file. Plain byte-level BPE uses tiktoken, which gives the same IDs several times faster."""

    def __init__(self, tokenizer_file: str | Path) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._fast = _to_tiktoken_encoding(json.loads(self._definition))
        self.highest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, text: str) -> np.ndarray:
        if self._fast is not None:
            try:
                return self._fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on a million consecutive whitespace characters; fall back to tokenizers.
                pass
        return np.array(
            self._library.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _to_tiktoken_encoding(config: dict) -> Encoding | None:
    """Convert a tokenizer config to tiktoken. Returns None unless it is plain byte-level BPE with merges in ID order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        "merges" in model
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ids = [
        regular_tokens.get("".join(pair).replace(" ", ""), -1)
        for pair in model["merges"]
    ]
    if merge_ids != sorted(merge_ids) or len(regular_tokens) != 256 + len(merge_ids):
        return None
    ranks = {
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1"): token_id
        for token, token_id in regular_tokens.items()
    }
    return Encoding(
        "byte_pairs",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
