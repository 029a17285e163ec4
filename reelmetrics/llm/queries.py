"""Jobs that run each corpus operator on a full table in a data directory, with production settings.

Texts, ids and spans are reported as digests so that runs can be compared. Jobs that can be
expressed in SQL are followed by an equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from reelmetrics.llm import recipe
from reelmetrics.llm.exact_dedup import content_hash, exact_duplicates
from reelmetrics.llm.jaccard import near_duplicates
from reelmetrics.llm.language import LanguageModel
from reelmetrics.llm.recipe import read_corpus_table
from reelmetrics.llm.secret_scan import BASE_RULES, find_secrets
from reelmetrics.llm.substring_dedup import remove_repeats
from reelmetrics.llm.token_counts import count_tokens
from reelmetrics.llm.top_k import quantize_embeddings, top_k
from reelmetrics.llm.url_filters import filter_urls, create_rule_table
from reelmetrics.llm.vocabularies import resolve_vocabulary_path

_TO_LOWER_SQL = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those exceeding a 1024-token context."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(docs_df, resolve_vocabulary_path(recipe.TOKENIZER_FILE))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag under the training mixture."""
    return recipe.training_mixture().calibrate(
        read_corpus_table(spark, data_dir, "documents")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and near-duplicate count (0.8 Jaccard on 5-word shingles)."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates(docs_df, count_links=True).drop("row_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages_df, create_rule_table(spark, recipe.URL_RULES))


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, recipe.URL_RULES))}),
parsed AS (
    SELECT row_number() OVER () AS page, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER_SQL}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(r.host || r.path) DESC) = 1
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    encoded_df = recipe.load_training_tokenizer(spark).round_trip(docs_df, packed=True)
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for each embedding whose id is a multiple of 100."""
    vectors_df = quantize_embeddings(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors_df.filter(col("vec_id") % 100 == 0), vectors_df)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS position, vec_id,
        [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS (
    SELECT q.position, q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id,
    row_number() OVER (PARTITION BY position ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    Documents with a null id have no fold: they are neither trained on nor marked as held out.
    """
    docs_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    return model.identify(docs_df, coalesce(is_held_out, lit(False)).alias("held_out"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document to keep from it."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return exact_duplicates(docs_df, content_hash().alias("text_sha256"))


EXACT_DUPLICATE_GROUPS_SQL = f"""
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), {_TO_LOWER_SQL}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts for the three base kinds."""
    secrets_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return secrets_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and summarize each document's remaining text."""
    deduplicated_df = remove_repeats(read_corpus_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)
