"""Byte-level pre-tokenization that processes each distinct text segment only once.

Uses the standard byte-level BPE split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

With this pattern, a pre-token always starts at the last whitespace character before non-whitespace,
and wherever a run of letters ends. The text on each side of such a boundary can be pre-tokenized
independently. Texts are therefore split at these boundaries into segments, mostly single words,
and deduplicated with Arrow before further processing.
"""

import codecs
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from reelmetrics.llm.workers import utf8_bytes

# Segmentation needs about 20x the input size in memory, so process this many bytes at a time.
TEXT_CHUNK_BYTES = 2**20
# Per-worker cache limits: the number of entries, and the longest segment worth caching.
MAX_CACHED_SEGMENTS = 2**17
_MAX_CACHED_SEGMENT_LENGTH = 64
_SEGMENT_BATCH_SIZE = 2048

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Also includes the UTF-8 lead bytes of all non-ASCII whitespace characters.
_MAY_START_SPACE = _IS_ASCII_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Below this code point (Latin, Greek, Cyrillic), recent Unicode versions classify letters alike.
_STABLE_SCRIPTS_END = "\u0530"

_pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=True)


def _build_byte_alphabet() -> str:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from U+0100."""
    fallback_chars = map(chr, range(256, 512))
    latin1_chars = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in latin1_chars
    )


_ALPHABET = _build_byte_alphabet()
_CODE_POINT_TO_BYTE = {ord(character): byte for byte, character in enumerate(_ALPHABET)}


def bytes_to_unicode(raw: bytes) -> str:
    """Map each byte to one visible Unicode character."""
    return codecs.charmap_decode(raw, "strict", _ALPHABET)[0]


def unmapped(piece: str) -> bytes:
    """Convert the output of :func:`bytes_to_unicode` back to bytes."""
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def pretokens(text: str) -> list[str]:
    """Split text into pre-tokens, encoded with the byte-to-Unicode mapping."""
    word = text.removeprefix(" ")
    if word.isalpha() and (word.isascii() or max(word) < _STABLE_SCRIPTS_END):
        return [bytes_to_unicode(text.encode())]
    return [pretoken for pretoken, _ in _pre_tokenizer.pre_tokenize_str(text)]


class Segments(NamedTuple):
    """Dictionary-encoded texts: text i is ``indexes[offsets[i]:offsets[i + 1]]`` in ``distinct``."""

    distinct: list[str]
    indexes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split texts at guaranteed pre-token boundaries."""
        data, text_offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] <= ord(" "))
        is_boundary[spaces] = (
            _IS_ASCII_SPACE[data[spaces]] & ~_MAY_START_SPACE[data[spaces + 1]]
        )
        # Ignore the lookahead from a text's last byte, since it reads into the next text.
        is_boundary[text_offsets - 1] = False
        non_letters = np.flatnonzero(data[1:] < ord("A")) + 1
        is_boundary[non_letters] |= _IS_ASCII_LETTER[data[non_letters - 1]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        return cls(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist(),
            segments.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


class SegmentCache:
    """Per-segment result cache. When full, it evicts all entries not used by the current lookup."""

    def __init__(self):
        self._known = {}

    def results(
        self, segments: list[str], compute: Callable[[list[str]], Iterable]
    ) -> list:
        """Return a result for each of the distinct ``segments``, computing misses in batches."""
        results = list(map(self._known.get, segments))
        miss_indexes = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(miss_indexes) > MAX_CACHED_SEGMENTS:
            self._known = {
                segment: cached
                for segment, cached in zip(segments, results)
                if cached is not None
            }
        for start in range(0, len(miss_indexes), _SEGMENT_BATCH_SIZE):
            batch_indexes = miss_indexes[start : start + _SEGMENT_BATCH_SIZE]
            for index, result in zip(
                batch_indexes, compute([segments[i] for i in batch_indexes])
            ):
                results[index] = result
                if len(segments[index]) <= _MAX_CACHED_SEGMENT_LENGTH:
                    self._known[segments[index]] = result
        return results
