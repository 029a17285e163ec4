"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

A text with a unique length, or a unique combination of length and prefix, has no duplicates and
skips full normalisation and hashing. No step shuffles text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from reelmetrics.llm.documents import (
    ascii_lower,
    doc_id,
    filter_kept_rows,
    row_key,
    materialize_and_clean_shuffles,
    valid_utf8_text,
)
from reelmetrics.llm.screens import Screen
from reelmetrics.operators.skew import salted_join
from reelmetrics.sources.scratch import release


def content_hash() -> Column:
    """Return the SHA-256 of a document's normalised text, in lowercase hex."""
    return sha2(ascii_lower(valid_utf8_text()), 256)


def exact_duplicates(
    docs: DataFrame, *passthrough_cols: Column, prefix_length: int = 128
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` and ``passthrough_cols`` for every row.

    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row per
    group is ``kept``, even among duplicate rows: one with the largest id, ``keep_id``. Null ids
    sort lowest.
    """
    length = octet_length(valid_utf8_text())
    prefix_hash = xxhash64(
        length, ascii_lower(substring(valid_utf8_text(), 1, prefix_length))
    )
    prefilter = _build_duplicate_prefilter(
        docs.select(length.alias("length"), prefix_hash.alias("outline"))
    )

    # Prefilter false positives only cost an extra hash and end up in single-row groups.
    projected = docs.select(
        doc_id(),
        valid_utf8_text(),
        struct(doc_id(), *passthrough_cols).alias("carried"),
    )
    doc_hashes = materialize_and_clean_shuffles(
        prefilter.mark(projected, prefix_hash).select(
            "doc_id",
            "carried",
            when(col("passes"), content_hash()).alias("content"),
            monotonically_increasing_id().alias("row"),
        )
    )
    release(prefilter.bitmap)

    candidates = doc_hashes.filter("content IS NOT NULL")
    groups = candidates.groupBy("content").agg(
        F.max(struct("doc_id", "row")).alias("last"), count("*").alias("group_size")
    )
    # Materializing both sides lets AQE also split skewed groups that are too small to be salted.
    grouped = salted_join(
        candidates, materialize_and_clean_shuffles(groups), "content"
    ).selectExpr(
        "doc_id",
        "last.doc_id AS keep_id",
        "group_size",
        "row = last.row AS kept",
        "carried",
    )
    singletons = doc_hashes.filter("content IS NULL").selectExpr(
        "doc_id", "doc_id", "1L", "true", "carried"
    )
    passthrough_names = doc_hashes.schema["carried"].dataType.names[1:]
    extra_cols = [col("carried")[name].alias(name) for name in passthrough_names]
    return grouped.union(singletons).select(
        "doc_id", "keep_id", "group_size", "kept", *extra_cols
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`exact_duplicates` keeps, preserving all columns."""
    return filter_kept_rows(docs, exact_duplicates(docs, row_key()))


def _build_duplicate_prefilter(df: DataFrame) -> Screen:
    """Build a prefilter of the length-and-prefix hashes that occur more than once."""
    prefix_hashes = materialize_and_clean_shuffles(df)
    duplicate_lengths = materialize_and_clean_shuffles(
        prefix_hashes.groupBy("length").count().filter("count > 1")
    )
    length_matches = salted_join(
        prefix_hashes, duplicate_lengths, "length", how="left_semi"
    )
    duplicate_prefixes = length_matches.groupBy("outline").count().filter("count > 1")
    prefilter = Screen.of(duplicate_prefixes, "outline")
    release(prefix_hashes, duplicate_lengths)
    return prefilter
