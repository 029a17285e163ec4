"""Set similarity self-join on a Jaccard threshold, without a full pairwise comparison.

Each set's tokens are sorted by ascending frequency. Two similar sets can each skip only a bounded
number of tokens before their first shared one, so a set only needs to be indexed by its first few
tokens (prefix filtering). When a frequent token would produce a large bucket, the signature is
extended with the second shared token, then the third, and so on. Sets that share a signature must
pass size, positional and bitmap filters before their tokens are compared.

No step introduces false negatives. Identical sets are deduplicated before the search, and a set too
large for an array is hash-partitioned into chunks by token: if two sets are similar, so is at least
one pair of corresponding chunks.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelmetrics import settings
from reelmetrics.operators.ratings import rated_pairs
from reelmetrics.operators.skew import SALT_COLUMN, Spread, salted_join
from reelmetrics.operators.tags import tag_sets
from reelmetrics.sources.scratch import materialize, materialize_and_count

# A signature is extended while more than this many sets are expected to contain all its tokens.
_CROWD = 300
# Extension is capped by the number of tokens per signature and of signatures per set.
_MAX_SIGNATURE_TOKENS = 4
_MAX_SIGNATURES = 500
_BITMAP_WORDS = ("bits_0", "bits_1", "bits_2", "bits_3")
# Tolerance that prevents floating-point rounding from tightening a bound.
_SLACK = 1e-9


def find_similar_users(
    ratings: DataFrame, min_movies: int = 10, min_jaccard: float = 0.5
) -> DataFrame:
    """Find pairs of users who rated mostly the same movies, such as duplicate accounts."""
    pairs = similar_sets(rated_pairs(ratings), min_movies, min_jaccard)
    return pairs.toDF("user_a", "user_b", "shared_movies", "jaccard")


def similar_tagged_movies(
    tags: DataFrame, min_tags: int = 5, min_jaccard: float = 0.5
) -> DataFrame:
    """Find pairs of movies with mostly the same tags."""
    pairs = similar_sets(tag_sets(tags), min_tags, min_jaccard)
    return pairs.toDF("movie_a", "movie_b", "shared_tags", "jaccard")


def similar_sets(members: DataFrame, min_size: int, min_jaccard: float) -> DataFrame:
    """Find all pairs of similar sets that each have at least ``min_size`` tokens.

    ``members`` must have distinct rows and two columns: the set's owner and a token.
    Returns ``owner_a, owner_b, shared, jaccard``, with ``owner_a < owner_b``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError(
            f"min_jaccard must be above 0 and at most 1, not {min_jaccard}."
        )
    members = materialize(members.toDF("owner", "token"))
    sets, set_count = materialize_and_count(_assign_canonical_owners(members, min_size))
    chunks = materialize(_build_sorted_chunks(members, sets, set_count, min_jaccard))
    candidates = _candidates(
        _generate_signatures(chunks, set_count, min_size, min_jaccard), min_jaccard
    )
    similar_pairs = _count_shared_tokens(materialize(candidates), chunks).filter(
        col("jaccard") >= min_jaccard
    )
    return _expand_duplicate_sets(materialize(similar_pairs), sets)


def _assign_canonical_owners(members: DataFrame, min_size: int) -> DataFrame:
    """Return ``owner, size, original``; ``original`` is the smallest owner of an identical set."""
    hashes = [bit_xor(xxhash64(lit(seed), "token")) for seed in range(2)]
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), array(count("*"), *hashes).alias("fingerprint"))
        .filter(col("size") >= min_size)
    )
    canonical_owners = sets.groupBy("fingerprint").agg(F.min("owner").alias("original"))
    return salted_join(sets, canonical_owners, "fingerprint").drop("fingerprint")


def _build_sorted_chunks(
    members: DataFrame, sets: DataFrame, set_count: int, min_jaccard: float
) -> DataFrame:
    """Collect canonical sets into token arrays, rarest first, with token frequencies and a bitmap.

    A set is split into ``2 ** level`` chunks, at its own level and at that of any larger set it
    could match. Typical sets only have level 0.
    """
    max_length = settings.max_list_length(members.sparkSession)

    def get_split_level(size: Column) -> Column:
        return greatest(ceil(log2(size / max_length)), lit(0)).cast("int")

    size = col("size")
    split_levels = sets.filter(col("owner") == col("original")).select(
        "owner",
        size.alias("set_size"),
        explode(
            sequence(
                get_split_level(size), get_split_level(size / min_jaccard + _SLACK)
            )
        ).alias("level"),
        get_split_level(size).alias("own_level"),
    )
    token_frequencies = members.groupBy("token").agg(
        least(count("*") / max(set_count, 1), lit(1)).cast("float").alias("share")
    )
    entries = Spread.of(members, "token").join(
        salted_join(members, split_levels, "owner"), token_frequencies
    )

    chunk_id = pmod(xxhash64("token"), expr("shiftleft(1L, level)")).alias("piece")
    bit_index = pmod(F.hash("token"), 64 * len(_BITMAP_WORDS))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = [
        bit_or(
            when(shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        ).alias(word)
        for word_index, word in enumerate(_BITMAP_WORDS)
    ]
    return (
        entries.groupBy("owner", "set_size", "own_level", "level", chunk_id)
        .agg(
            sort_array(collect_list(struct("share", "token"))).alias("entries"), *bitmap
        )
        .withColumns({"tokens": col("entries.token"), "shares": col("entries.share")})
        .drop("entries")
    )


def _generate_signatures(
    chunks: DataFrame, set_count: int, min_size: int, min_jaccard: float
) -> DataFrame:
    """Generate a signature for each token sequence that could start a chunk's overlap with a match.

    Larger chunks use shorter signatures. So besides its own final signatures, a chunk keeps the
    shorter ones that a larger match may use; ``is_final`` distinguishes the two.
    """
    min_overlap = math.ceil(2 * min_size * min_jaccard / (1 + min_jaccard) - _SLACK)
    max_length = max(1, min(_MAX_SIGNATURE_TOKENS, min_overlap))
    size = F.size("tokens")
    signatures = chunks.withColumns(
        {
            "size": size,
            # Maximum number of this chunk's tokens that can be missing from a similar chunk.
            "may_skip": floor(size * (1 - min_jaccard) + _SLACK).cast("int"),
            # Maximum signature length for this chunk and for its largest possible match.
            "own_length": _signature_length(size, max_length, min_jaccard),
            "partner_length": _signature_length(
                size / min_jaccard + _SLACK, max_length, min_jaccard
            ),
            "signature": xxhash64("level", "piece"),
            # Expected number of sets that contain all tokens of the signature so far.
            "crowd": lit(float(set_count)),
            "skipped": lit(0),
            "is_growing": lit(True),
            "is_final": lit(False),
        }
    )
    for length in range(1, max_length + 1):
        signatures = _extend_signatures(signatures, length)
    output_columns = [
        "owner",
        "set_size",
        "own_level",
        "size",
        "skipped",
        "is_final",
        *_BITMAP_WORDS,
    ]
    return signatures.select("signature", *output_columns)


def _extend_signatures(signatures: DataFrame, length: int) -> DataFrame:
    """Extend each growing signature to ``length`` tokens, with one row per possible next token.

    ``place`` is that token's 1-based position. Position 0 leaves the signature unchanged.
    """
    position = col("place")
    no_extension = array(lit(0))
    next_positions = sequence(col("skipped") + length, col("may_skip") + length)
    candidate_positions = (
        when(~col("is_growing"), no_extension)
        .when(col("partner_length") < length, concat(no_extension, next_positions))
        .otherwise(next_positions)
    )
    expected_bucket_size = col("crowd") * get("shares", position - 1)
    should_extend = (expected_bucket_size > _CROWD) & (col("own_length") > length)
    updates = {
        "signature": xxhash64("signature", get("tokens", position - 1)),
        "crowd": expected_bucket_size,
        "skipped": position - length,
        "is_final": ~should_extend,
    }
    return signatures.withColumn("place", explode(candidate_positions)).withColumns(
        {
            name: when(position > 0, value).otherwise(col(name))
            for name, value in updates.items()
        }
        | {"is_growing": (position > 0) & should_extend}
    )


def _signature_length(size: Column, max_length: int, min_jaccard: float) -> Column:
    """Return the maximum signature length for a chunk of ``size``; chunks of a split set use 1."""
    allowed_length = lit(1)
    for length in range(2, max_length + 1):
        skip_limit = next(
            skips
            for skips in itertools.count()
            if math.comb(skips + length, length) > _MAX_SIGNATURES
        )
        is_allowed = (col("level") == 0) & (size * (1 - min_jaccard) < skip_limit)
        allowed_length = allowed_length + is_allowed.cast("int")
    return allowed_length


def _candidates(signatures: DataFrame, min_jaccard: float) -> DataFrame:
    """Return owner pairs whose chunks share a signature and pass the cheap overlap filters."""

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in df.columns[1:]}
        )

    # The overlap of two similar chunks is at least this fraction of their combined size.
    min_overlap_ratio = min_jaccard / (1 + min_jaccard) - _SLACK
    size = col("size")
    larger = signatures.filter("is_final")
    smaller = signatures.filter(size - col("skipped") >= size * 2 * min_overlap_ratio)
    combined_size = col("size_a") + col("size_b")
    hamming_distance = sum(
        bit_count(col(f"{word}_a").bitwiseXOR(col(f"{word}_b")))
        for word in _BITMAP_WORDS
    )
    max_overlap = least(
        col("size_a") - col("skipped_a"),
        col("size_b") - col("skipped_b"),
        (combined_size - hamming_distance) / 2,
    )
    # Force a sort-merge join: Spark's size estimate misses that signatures far outnumber chunks.
    return (
        salted_join(
            add_suffix(larger, "a"), add_suffix(smaller, "b").hint("merge"), "signature"
        )
        .filter("size_a > size_b OR (size_a = size_b AND owner_a > owner_b)")
        .filter(max_overlap >= combined_size * min_overlap_ratio)
        .select(
            least("owner_a", "owner_b").alias("owner_a"),
            greatest("owner_a", "owner_b").alias("owner_b"),
            greatest("own_level_a", "own_level_b").alias("level"),
            (col("set_size_a") + col("set_size_b")).alias("both_sizes"),
        )
        .distinct()
    )


def _count_shared_tokens(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count the shared tokens of each candidate pair, chunk by chunk."""
    chunk_pairs = candidates.withColumn(
        "piece", explode(expr("sequence(0L, shiftleft(1L, level) - 1)"))
    )
    for side, salting_plan in zip("ab", Spread.each(candidates, "owner_a", "owner_b")):
        tokens = chunks.select(
            col("owner").alias(f"owner_{side}"),
            "level",
            "piece",
            col("tokens").alias(f"tokens_{side}"),
        )
        join_keys = [*salting_plan.join_columns, "level", "piece"]
        chunk_pairs = (
            salting_plan.scatter(chunk_pairs)
            .join(salting_plan.replicate(tokens), join_keys)
            .drop(SALT_COLUMN)
        )
    overlap = F.sum(F.size(array_intersect("tokens_a", "tokens_b")))
    return (
        chunk_pairs.groupBy("owner_a", "owner_b", "both_sizes")
        .agg(
            overlap.alias("shared"),
            (overlap / (col("both_sizes") - overlap)).alias("jaccard"),
        )
        .drop("both_sizes")
    )


def _expand_duplicate_sets(similar_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand canonical pairs to all owner pairs; owners of identical sets all match each other."""
    self_pairs = (
        sets.filter(col("owner") != col("original"))
        .selectExpr(
            "original AS owner_a",
            "original AS owner_b",
            "size AS shared",
            "1D AS jaccard",
        )
        .distinct()
    )
    pairs = similar_pairs.unionByName(self_pairs)
    for side in "ab":
        owners = sets.selectExpr(f"original AS owner_{side}", f"owner AS copy_{side}")
        pairs = salted_join(pairs, owners, f"owner_{side}")
    return pairs.filter("owner_a != owner_b OR copy_a < copy_b").select(
        least("copy_a", "copy_b").alias("owner_a"),
        greatest("copy_a", "copy_b").alias("owner_b"),
        "shared",
        "jaccard",
    )
