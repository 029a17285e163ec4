"""Five-stage pipeline that converts raw documents into token ids for a training set.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return rows of ``docs`` with the same columns. See the operators' docstrings for how
nulls, empty texts, ties and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelmetrics.llm import recipe
from reelmetrics.llm.documents import materialize_and_clean_shuffles, valid_utf8_text
from reelmetrics.llm.exact_dedup import drop_exact_duplicates
from reelmetrics.llm.jaccard import drop_near_duplicates
from reelmetrics.llm.language import LanguageModel
from reelmetrics.sources.scratch import release, tracked_tables


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled rows, set ``lang``, and drop rejected texts."""
    return LanguageModel.fit(docs).accept(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster at 80% five-word shingle similarity and keep one row with the smallest id in each."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the training mixture."""
    return recipe.training_mixture().sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id, lang, source, token_ids, n_tokens`` and flag lossless round trips."""
    encoded = recipe.load_training_tokenizer(spark).round_trip(
        docs, "lang", "source", valid_utf8_text()
    )
    is_lossless = col("decoded") == col("text").cast("binary")
    return encoded.withColumn("lossless", is_lossless).drop("text", "decoded")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each as Parquet in the shared directory.

    Once a stage is materialized, its intermediate tables and the previous result are released.
    Peak scratch usage therefore depends on the largest stage rather than the sum of all stages.
    """
    docs = recipe.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with tracked_tables() as intermediates:
            stage_output = stage(spark, docs, sf_dir)
        result = materialize_and_clean_shuffles(stage_output)
        release(docs, *intermediates)
        docs = result
    return docs
