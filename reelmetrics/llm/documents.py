"""Document column expressions, and helpers for applying an operator's keep/drop decisions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    length,
    lit,
    lower,
    make_valid_utf8,
    min_by,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from reelmetrics import settings
from reelmetrics.llm.screens import Screen
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import materialize, materialize_with_metrics

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text() -> Column:
    """Return the document text, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def row_key() -> Column:
    """Return a key that only duplicate rows share, even when ids are null or not unique."""
    return concat_ws(":", doc_id(), xxhash64(valid_utf8_text())).alias("row_key")


def materialize_and_clean_shuffles(
    df: DataFrame, options: dict | None = None
) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files, which can be as large as the corpus."""
    with settings.session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, options)


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as kept in ``decisions``, preserving all columns.

    ``decisions`` must have ``row_key, kept`` for every row. At most one copy of a duplicate row is
    kept. Rows that the prefilter identifies as unaffected are not shuffled.
    """
    decisions = materialize_and_clean_shuffles(decisions.select("row_key", "kept"))
    affected_keys, metrics = materialize_with_metrics(
        decisions.groupBy("row_key")
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .filter(~col("all_stay"))
        .drop("all_stay"),
        repeated=count_if("one_stays"),
    )
    spread = Spread.of(decisions, "row_key")
    keyed_docs = docs.select(row_key(), struct("*").alias("document"))
    flagged_docs = Screen.of(affected_keys, "row_key").mark(keyed_docs, "row_key")
    candidates, unaffected = (
        flagged_docs.filter(condition).drop("passes")
        for condition in ("passes", "NOT passes")
    )
    kept_docs = unaffected.unionByName(
        spread.join(candidates, affected_keys, "left_anti")
    )
    if metrics["repeated"]:
        duplicates = spread.join(
            candidates, affected_keys.filter("one_stays"), "left_semi"
        )
        canonical_doc = min_by("document", col("document").cast("string")).alias(
            "document"
        )
        kept_docs = kept_docs.unionByName(
            duplicates.groupBy("row_key").agg(canonical_doc)
        )
    return kept_docs.select("document.*")
