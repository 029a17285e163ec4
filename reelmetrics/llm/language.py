"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a unit TF-IDF vector of hashed character n-grams. Each language's
training vectors are clustered so that different styles and lengths get their own centroids, and a
text is assigned the language of the centroid with the highest cosine similarity. It is rejected if
that similarity is low relative to labelled texts of the same language and length, since short
texts always score low.
"""

import math
import sys
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reelmetrics.llm import workers
from reelmetrics.llm.documents import (
    doc_id,
    materialize_and_clean_shuffles,
    valid_utf8_text,
)
from reelmetrics.sources.scratch import release, materialized_row_count

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_FEATURE_BITS = 13
_NUM_FEATURES = 2**_FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
# 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_PER_CHUNK = 2**20
_KMEANS_ITERATIONS = 10
# Length band b covers texts with 2^(b - 1) to 2^b - 1 n-grams.
_NUM_LENGTH_BANDS = 40
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, length_band int"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding unit-length ``centroids``, each centroid's index in
    ``languages``, and the cosine rejection threshold for each language and length band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    language_of_centroid: np.ndarray
    least_cosine: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        texts_per_language: int = 1000,
        centroids_per_language: int = 6,
        min_similarity_ratio: float = 0.5,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring rows that have no label or no letters.

        Centroids are fitted on at most ``texts_per_language`` distinct texts per language, sampled
        by hash. Rejection thresholds use all rows: ``min_similarity_ratio`` times the median cosine
        similarity for that language and length band. At most :data:`MAX_LANGUAGES` distinct labels
        are supported.
        """
        spark = labelled_docs.sparkSession
        labelled_docs = labelled_docs.select(
            col("lang").cast("string"), valid_utf8_text()
        )
        labelled_docs = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        vectors = _sample_vectors(labelled_docs, texts_per_language)
        idf = _inverse_document_frequencies(vectors)
        clusters = _cluster_languages(vectors, idf, centroids_per_language)
        release(vectors)

        languages, language_indices = np.unique(
            clusters["lang"].to_pylist(), return_inverse=True
        )
        centroids = clusters["centroid"].combine_chunks().flatten().to_numpy()
        zero_thresholds = np.zeros((len(languages), _NUM_LENGTH_BANDS))
        model = cls(
            languages.tolist(),
            idf,
            centroids.reshape(-1, _NUM_FEATURES),
            language_indices,
            zero_thresholds,
        )
        predictions = labelled_docs.select(
            model.predict(spark, "text").alias("each")
        ).select("each.*")
        return replace(
            model, least_cosine=min_similarity_ratio * model._usual_cosines(predictions)
        )

    def identify(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        """Return ``doc_id``, ``passthrough_cols`` and ``lang_pred, score, rejected`` per row.

        ``score`` is the cosine similarity to the nearest centroid; ties go to the first language by
        name. Rejected texts still report their nearest language. Null texts and texts without
        letters are labelled ``und``, score 0 and are rejected. A model trained on no usable data
        labels all other texts ``und`` too, but does not reject them.
        """
        prediction = self.predict(docs.sparkSession, valid_utf8_text()).alias(
            "prediction"
        )
        scored = docs.select(
            struct(doc_id(), *passthrough_cols).alias("document"), prediction
        )
        fields = [f"prediction.{name}" for name in ("lang_pred", "score", "rejected")]
        return scored.select("document.*", *fields)

    def accept(self, docs: DataFrame) -> DataFrame:
        """Return the rows that are not rejected, with ``lang`` set to the predicted language."""
        prediction = self.predict(docs.sparkSession, valid_utf8_text()).alias(
            "prediction"
        )
        scored = docs.select(struct("*").alias("document"), prediction)
        relabelled = col("document").withField("lang", col("prediction.lang_pred"))
        accepted = scored.filter(~col("prediction.rejected"))
        return accepted.select(relabelled.alias("document")).select("document.*")

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a ``lang_pred, score, rejected, length_band`` struct from the full text only."""
        workers.prepare_workers(spark)
        model = spark.sparkContext.broadcast(self)

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_udf(texts: pa.Array) -> pa.Array:
            field_types = [pa.string(), pa.float64(), pa.bool_(), pa.int32()]
            field_names = ["lang_pred", "score", "rejected", "length_band"]
            predictions = [
                model.value._predict_one(doc_text or "")
                for doc_text in texts.to_pylist()
            ]
            return pa.array(predictions, pa.struct(zip(field_names, field_types)))

        # Mark as nondeterministic so filtering on one field does not score every text twice.
        return predict_udf.asNondeterministic()(text)

    def _predict_one(self, text: str) -> tuple[str, float, bool, int]:
        counts = _ngram_counts(text)
        band = int(counts.sum()).bit_length()
        if not band or not self.languages:
            return UNDETERMINED, 0.0, not band, band
        cosines = self.centroids @ _tfidf_unit_vector(counts, self.idf)
        language_index = self.language_of_centroid[cosines.argmax()]
        score = min(1.0, round(float(cosines.max()), 5))
        rejected = bool(score < self.least_cosine[language_index, band])
        return self.languages[language_index], score, rejected, band

    def _usual_cosines(self, predictions: DataFrame) -> np.ndarray:
        """Return median cosines by language and length band, fitted to be non-decreasing in length.

        An empty band inherits the value of the next shorter band, or 0 if there is none.
        """
        medians, text_counts = np.zeros((2, len(self.languages), _NUM_LENGTH_BANDS))
        identified = predictions.filter(col("lang_pred").isin(self.languages))
        # The median aggregate stores a count per distinct value, so rounding bounds its memory use.
        aggregations = F.median(F.round("score", 4)), F.count("*")
        band_stats = identified.groupBy("lang_pred", "length_band").agg(*aggregations)
        for language, band, median, count in band_stats.collect():
            index = self.languages.index(language), band
            medians[index], text_counts[index] = median, count
        for cosines, counts in zip(medians, text_counts):
            cosines[counts > 0] = _fit_isotonic_regression(
                cosines[counts > 0], counts[counts > 0]
            )
        return np.maximum.accumulate(medians, axis=1)


def _fit_isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence that minimises weighted absolute error from ``values``.

    Adjacent violators are pooled and set to their weighted median, the higher value on a tie. A
    sparse, noisy band therefore takes the value of the preceding bands instead of lowering them.
    """
    fitted = values.copy()
    for last in range(len(values)):
        first = last
        while first and fitted[first - 1] > fitted[last]:
            first = np.searchsorted(fitted[:first], fitted[first - 1])
            pool = first + np.argsort(values[first : last + 1])
            cum_weights = weights[pool].cumsum()
            fitted[pool] = values[
                pool[np.searchsorted(cum_weights, cum_weights[-1] / 2, "right")]
            ]
    return fitted


def _sample_vectors(labelled_docs: DataFrame, texts_per_language: int) -> DataFrame:
    """Return ``lang, draw, features, counts`` for each language's lowest-hashing distinct texts.

    A histogram of the hashes, with buckets about 2% wide, gives each language's sampling cutoff.
    This avoids ranking all texts of a language in a single task.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    bucketed = labelled_docs.withColumns(
        {"draw": text_hash, "step": ceil(50 * log1p(text_hash))}
    )
    histogram = bucketed.groupBy("lang", "step").agg(
        count_distinct("draw").alias("texts")
    )
    running_total = F.sum("texts").over(Window.partitionBy("lang").orderBy("step"))
    cutoffs = materialize_and_clean_shuffles(
        histogram.withColumn(
            "fits", running_total <= greatest("texts", lit(texts_per_language))
        )
        .filter("fits")
        .groupBy("lang")
        .agg(F.max("step").alias("last_step"))
    )
    if materialized_row_count(cutoffs) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
    sample = (
        bucketed.join(broadcast(cutoffs), "lang").filter("step <= last_step").distinct()
    )

    def vectorize(batch: pa.RecordBatch) -> list:
        features, counts = [], []
        for dense_counts in map(_ngram_counts, batch["text"].to_pylist()):
            features.append(np.flatnonzero(dense_counts).astype(np.int16))
            counts.append(dense_counts[features[-1]].astype(np.float32))
        return [batch["lang"], batch["draw"], features, counts]

    schema = "lang string, draw long, features array<short>, counts array<float>"
    return materialize_and_clean_shuffles(
        workers.map_chunks(sample, vectorize, schema).filter("size(features) > 0")
    )


def _inverse_document_frequencies(vectors: DataFrame) -> np.ndarray:
    features = vectors.select(explode("features").alias("feature"))
    feature_counts = features.groupBy("feature").count().toArrow()
    frequencies = np.zeros(_NUM_FEATURES)
    frequencies[feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    # Smoothing stops a few unseen n-grams, e.g. in a key or an address, from dominating a vector.
    num_texts = materialized_row_count(vectors)
    smoothing = 1 + math.sqrt(num_texts)
    return (1 + np.log((num_texts + smoothing) / (frequencies + smoothing))).astype(
        np.float32
    )


def _cluster_languages(
    vectors: DataFrame, idf: np.ndarray, num_centroids: int
) -> pa.Table:
    """Return ``lang, centroid`` from spherical k-means, one task per language's bounded sample."""

    @workers.frugal
    def fit_centroids(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        points = np.zeros((sample.num_rows, _NUM_FEATURES), np.float32)
        for point, features, counts in zip(
            points, sample["features"], sample["counts"]
        ):
            point[features.values.to_numpy()] = counts.values.to_numpy()
            point[:] = _tfidf_unit_vector(point, idf)
        centroids = points[:num_centroids]
        for _ in range(_KMEANS_ITERATIONS):
            assignments = (points @ centroids.T).argmax(axis=1)
            sums = (np.unique(assignments)[:, None] == assignments).astype(
                np.float32
            ) @ points
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return pa.table(
            {"lang": sample["lang"][: len(centroids)], "centroid": list(centroids)}
        )

    clusters = vectors.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroid array<float>"
    )
    return clusters.toArrow().sort_by("lang")


def _tfidf_unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF weights. The square root stops repeated lines from dominating."""
    weights = np.sqrt(counts.astype(np.float32)) * idf
    return weights / np.linalg.norm(weights)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table


def _ngram_counts(text: str) -> np.ndarray:
    """Count hashed character 2- to 4-grams, collapsing each run of non-letters to one separator."""
    counts = np.zeros(_NUM_FEATURES, np.int64)
    for start in range(0, len(text), _CHARS_PER_CHUNK):
        chunk = f" {text[start : start + _CHARS_PER_CHUNK]} "
        letters = _build_letter_lookup().take(
            np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        )
        keep_mask = letters > 0
        keep_mask[1:] |= letters[:-1] > 0
        keep_mask[0] = True
        letters = letters[keep_mask] + np.uint32(1)
        hashes = letters * _HASH_MULTIPLIER
        for length in range(2, _MAX_NGRAM_LENGTH + 1):
            hashes = (hashes[:-1] + letters[length - 1 :]) * _HASH_MULTIPLIER
            counts += np.bincount(hashes >> 32 - _FEATURE_BITS, minlength=_NUM_FEATURES)
    return counts
