"""Exact substring deduplication using fixed-block anchors.

Each text is split into non-overlapping anchor blocks of half a window, so every window contains a
complete block. If the window also occurs elsewhere, a rolling-hash probe there matches that block.
Only windows around these hits are compared, which extends each hit to its maximal exact repeat.

All hits are extended together by counting their windows rather than comparing them pairwise. The
cost is therefore linear in the word count, even for a passage found in a third of all documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmetrics.llm.blocks import Counts, TextBlocks
from reelmetrics.llm.documents import doc_id, valid_utf8_text
from reelmetrics.llm.words import encode_utf8, window_hashes, word_hashes
from reelmetrics.sources.scratch import release

# Each count packs two fields: the probe count in the low 32 bits, the anchor flag in the high 32.
_ANCHOR = np.uint64(2**32)
# Probe hash bits beyond those needed to address every byte. Extension discards false positives.
_SPARE_PROBE_BITS = 4


def remove_repeats(docs_df: DataFrame, window_size: int = 35) -> DataFrame:
    """Remove every word in a sequence of ``window_size`` words that also occurs elsewhere.

    Returns ``doc_id, n_words, n_removed, repeats, kept_text``. ``repeats`` lists the maximal
    removed spans as zero-based, end-exclusive word positions ``start, end``. ``kept_text`` contains
    the remaining words joined by single spaces.

    All occurrences are removed, including those within one document, and duplicates are detected
    on the original input. Duplicate rows therefore all become empty, while null texts, empty texts
    and texts shorter than the window lose no words. Windows are compared by 64-bit hash.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word.")
    anchor_size = (window_size + 1) // 2
    blocks = TextBlocks.store(docs_df.select(doc_id(), valid_utf8_text()))
    unused_bits = np.uint64(64 - blocks.text_bytes.bit_length() - _SPARE_PROBE_BITS)

    def hash_probes(words: np.ndarray) -> np.ndarray:
        return window_hashes(words, anchor_size) >> unused_bits << unused_bits

    def count_anchors_and_probes(batch: pa.RecordBatch) -> Counts:
        probes = [hash_probes(word_hashes(text)) for text in encode_utf8(batch["text"])]
        keys, counts = Counts.of(probes)
        counts = np.minimum(counts, 2)
        anchors = Counts.of([doc_probes[::anchor_size] for doc_probes in probes]).keys
        counts[np.searchsorted(keys, anchors)] += _ANCHOR
        return Counts(keys, counts)

    def count_candidate_windows(batch: pa.RecordBatch, hits: Counts) -> Counts:
        words = [word_hashes(text) for text in encode_utf8(batch["text"])]
        candidates = []
        for doc_words, doc_hits in zip(
            words, hits.look_up([hash_probes(hashes) for hashes in words])
        ):
            if len(doc_words) >= window_size and doc_hits.any():
                has_hit = _any_in_run(doc_hits > 0, window_size - anchor_size + 1)
                candidates.append(window_hashes(doc_words, window_size)[has_hit])
        return Counts.of(candidates)

    def deduplicate_batch(batch: pa.RecordBatch, duplicates: Counts) -> list:
        texts = encode_utf8(batch["text"])
        counts = duplicates.look_up(
            [window_hashes(word_hashes(text), window_size) for text in texts]
        )
        results = [
            _remove_repeated_spans(text, doc_counts > 0, window_size)
            for text, doc_counts in zip(texts, counts)
        ]
        return [batch["doc_id"], *map(list, zip(*results))]

    # Every anchor also counts as a probe, so a hit requires at least two probes.
    hits = blocks.count(
        count_anchors_and_probes,
        lambda total: (total > _ANCHOR) & (total % _ANCHOR > 1),
    )
    duplicates = blocks.count(
        count_candidate_windows, lambda total: total > 1, given=hits
    )
    release(hits)
    return blocks.map(
        deduplicate_batch,
        "doc_id long, n_words long, n_removed long, "
        "repeats array<struct<start: long, end: long>>, kept_text string",
        given=duplicates,
    )


def _any_in_run(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Return whether any flag is set in each sliding window of ``window_size`` flags."""
    prefix_sums = np.concatenate([[0], np.cumsum(flags)])
    return prefix_sums[window_size:] > prefix_sums[:-window_size]


def _remove_repeated_spans(
    text: bytes, is_repeat_start: np.ndarray, window_size: int
) -> tuple:
    words = text.split()
    if not is_repeat_start.any():
        return len(words), 0, [], b" ".join(words)
    is_removed = _any_in_run(np.pad(is_repeat_start, window_size - 1), window_size)
    boundaries = np.flatnonzero(
        np.diff(is_removed, prepend=False, append=False)
    ).tolist()
    kept_spans = zip([0, *boundaries[1::2]], [*boundaries[::2], len(words)])
    kept_text = b" ".join(
        word for start, end in kept_spans for word in words[start:end]
    )
    return (
        len(words),
        int(is_removed.sum()),
        list(zip(boundaries[::2], boundaries[1::2])),
        kept_text,
    )
