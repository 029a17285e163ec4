"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier whose powers are well distributed.
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode texts as UTF-8 bytes, so ``split`` and ``lower`` act only on ASCII characters."""
    return texts.cast(pa.large_binary()).to_pylist()


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in ``text``."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(token_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a hash of each sliding window of ``window_size`` words, indexed by start position."""
    window_count = max(0, len(token_hashes) - window_size + 1)
    hashes = token_hashes[:window_count].copy()
    for offset in range(1, window_size):
        hashes *= _HASH_BASE
        hashes += token_hashes[offset : offset + window_count]
    return hashes
