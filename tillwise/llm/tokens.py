"""Token ID storage format and vocabulary file lookup."""

import os
from pathlib import Path

import numpy as np

# Binary token ID columns store little-endian uint32 values. Decode with `np.frombuffer(value, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder` (default `$TOKENIZER_DIR`). Only the driver needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
