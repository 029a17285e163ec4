"""Fix audit findings: duplicate movies and ratings, tag spelling variants and unmatched rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    min_by,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)

from reelmetrics.functions.text import normalize_spelling, normalize_title
from reelmetrics.operators.audits import spelling_variants
from reelmetrics.operators.catalog import catalog_entries
from reelmetrics.operators.skew import Spread, salted_join
from reelmetrics.session import run_concurrently
from reelmetrics.sources import files
from reelmetrics.sources.scratch import materialize, release
from reelmetrics.sources.tables import read_tables, write_table


def consolidate(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write deduplicated ``movies``, ``ratings`` and ``movie_tags``, and return per-movie stats.

    Catalog movies whose titles differ only in case and whitespace are merged under the smallest
    id, and the mapping is written to ``movie_id_map``. A user's ratings of a merged movie are
    averaged, with the double-precision mean in ``exact_rating``. Tags are normalized to their most
    frequent spelling and deduplicated per user and movie. Rows with no user id or no catalog match,
    and blank tags, are written to ``quarantine`` with a rejection reason.
    """
    if files.is_same_path(spark, data_dir, output_dir):
        raise ValueError("Consolidating into the input folder would replace the input.")
    movies, ratings, tags = read_tables(
        spark, data_dir, "movies", "ratings", "movie_tags"
    )
    listings = _with_merged_id(movies)
    materialized_dfs = [listings]
    id_map = write_table(
        listings.select("movie_id", "merged_id"), output_dir, "movie_id_map"
    )

    def validate_and_remap(
        df: DataFrame, table_name: str, *extra_checks: Column
    ) -> DataFrame:
        """Quarantine invalid rows and return the rest, remapped to their merged movie id."""
        reason = coalesce(
            when(isnull("user_id"), "missing_user_id"),
            when(isnull("movie_id"), "missing_movie_id"),
            when(isnull("merged_id"), "unlisted_movie"),
            *extra_checks,
        )
        mapped = salted_join(df, id_map, "movie_id", how="left")
        validated = materialize(mapped.withColumn("reason", reason))
        materialized_dfs.append(validated)
        rejected = validated.filter("reason IS NOT NULL").select(*df.columns, "reason")
        write_table(rejected, files.join_path(output_dir, "quarantine"), table_name)
        return validated.filter("reason IS NULL").withColumn(
            "movie_id", col("merged_id")
        )

    def write_ratings() -> DataFrame:
        mean_ratings = (
            validate_and_remap(ratings, "ratings")
            .groupBy("user_id", "movie_id")
            .agg(
                avg("rating").cast("float").alias("rating"),
                avg("rating").alias("exact_rating"),
            )
        )
        return (
            write_table(mean_ratings, output_dir, "ratings")
            .groupBy("movie_id")
            .agg(
                count("*").alias("rating_count"),
                avg("exact_rating").alias("mean_rating"),
            )
        )

    def write_tags() -> DataFrame:
        valid = validate_and_remap(
            tags, "movie_tags", when(normalize_spelling("tag") == "", "blank_tag")
        )
        with_variants = Spread.of(tags, "tag").join(
            valid, spelling_variants(tags, "tag"), "left"
        )
        canonical_tag = coalesce("preferred_tag", "tag").alias("tag")
        normalized = with_variants.select("user_id", "movie_id", canonical_tag)
        written = write_table(normalized.distinct(), output_dir, "movie_tags")
        return written.groupBy("movie_id").agg(count("*").alias("tag_count"))

    def write_movies() -> DataFrame:
        return write_table(_merge_duplicate_listings(listings), output_dir, "movies")

    steps = [write_movies, write_ratings, write_tags]
    catalog, rating_stats, tag_counts = run_concurrently(
        spark, lambda step: step(), steps
    )
    release(*materialized_dfs)
    enriched = catalog.join(rating_stats, "movie_id", "left").join(
        tag_counts, "movie_id", "left"
    )
    return enriched.fillna(0, ["rating_count", "tag_count"])


def _with_merged_id(movies: DataFrame) -> DataFrame:
    entries = materialize(
        catalog_entries(movies).withColumn("title_key", normalize_title("title"))
    )
    canonical_ids = entries.groupBy("title_key").agg(
        F.min("movie_id").alias("merged_id")
    )
    listings = materialize(
        salted_join(entries, canonical_ids, "title_key").drop("title_key")
    )
    release(entries)
    return listings


def _merge_duplicate_listings(listings: DataFrame) -> DataFrame:
    return (
        listings.select("*", posexplode_outer("genres").alias("place", "genre"))
        .groupBy("merged_id")
        .agg(
            min_by("title", "movie_id").alias("title"),
            array_join(sort_array(collect_set("genre")), "|").alias("genres"),
            count_if(zeroifnull("place") == 0).alias("id_count"),
        )
        .withColumnRenamed("merged_id", "movie_id")
    )
