"""Count byte-level BPE tokens, with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the merge rules may not produce it.
Each entry is therefore encoded once up front. Pre-tokens verified to be single tokens count as 1,
and only the rest go through BPE merging.
"""

import json
import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from tokenizers import Tokenizer
from tokenizers.models import Model

from reelmetrics.llm import workers
from reelmetrics.llm.documents import doc_id, valid_utf8_text
from reelmetrics.llm.pretokens import (
    TEXT_CHUNK_BYTES,
    SegmentCache,
    Segments,
    pretokens,
)
from reelmetrics.llm.vocabularies import read_vocabulary


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int = 1024
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for every row, without a shuffle.

    Counts match the ``tokenizers`` library for the JSON file at ``tokenizer_path``, without added
    special tokens, truncation or padding. A special token that appears in a text counts as 1. Null
    and empty texts count as 0, and texts of any length are counted in full.
    """
    spark = docs_df.sparkSession
    counter = spark.sparkContext.broadcast(
        TokenCounter.of(read_vocabulary(spark, tokenizer_path))
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], batch["n_bytes"], counter.value.count(batch["text"])]

    texts_df = docs_df.select(doc_id(), valid_utf8_text())
    with_size_df = texts_df.withColumn("n_bytes", octet_length("text").cast("long"))
    counts_df = workers.map_chunks(
        with_size_df, count_batch, "doc_id long, n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


@dataclass
class TokenCounter:
    """Counts tokens using a tokenizer definition, its single-token strings and its added tokens."""

    definition: str
    whole_tokens: frozenset[str]
    added_tokens: re.Pattern | None
    cache: SegmentCache = field(default_factory=SegmentCache)

    @classmethod
    def of(cls, tokenizer_json: str) -> "TokenCounter":
        """Build a counter, precomputing which vocabulary entries encode to a single token."""
        config = json.loads(tokenizer_json)
        _validate_byte_level_tokenizer(config)
        model = Tokenizer.from_str(tokenizer_json).model
        vocabulary = config["model"]["vocab"]
        whole_tokens = frozenset(
            token for token in vocabulary if len(model.tokenize(token)) == 1
        )
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        added_pattern = (
            re.compile("|".join(map(re.escape, added_tokens))) if added_tokens else None
        )
        return cls(tokenizer_json, whole_tokens, added_pattern)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        return np.concatenate(
            list(map(self._count_piece, workers.iter_chunks(texts, TEXT_CHUNK_BYTES)))
        )

    def _count_piece(self, texts: pa.Array) -> np.ndarray:
        if self.added_tokens is None:
            return self._count_ordinary(texts)
        fragments = [self.added_tokens.split(text) for text in texts.to_pylist()]
        fragments = pa.array(fragments, pa.list_(pa.large_string()))
        # Every fragment except the last in each text is followed by one added token.
        counts = self._count_ordinary(fragments.values) + 1
        return np.diff(workers.lengths_to_offsets(counts)[fragments.offsets]) - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        segments = Segments.of(texts)
        counts = np.array(
            self.cache.results(segments.distinct, self._count_segments), np.int64
        )
        return np.diff(
            workers.lengths_to_offsets(counts[segments.indexes])[segments.offsets]
        )

    def _count_segments(self, segments: list[str]) -> list[int]:
        whole_tokens = self.whole_tokens
        tokenize = self._model.tokenize
        return [
            sum(
                [
                    1 if pretoken in whole_tokens else len(tokenize(pretoken))
                    for pretoken in pretokens(segment)
                ]
            )
            for segment in segments
        ]

    @cached_property
    def _model(self) -> Model:
        return Tokenizer.from_str(self.definition).model


def _validate_byte_level_tokenizer(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("lstrip", "rstrip", "single_word")
    if (
        config["model"].get("type", "BPE") != "BPE"
        or config["model"].get("dropout")
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
    ):
        raise ValueError(
            "The tokenizer must be a byte-level BPE that leaves the text as it is."
        )
