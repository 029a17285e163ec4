"""An exact Jaccard join on word shingles, by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

Shingles are ordered by document frequency, rarest first. Similar sets must share one of their
first few shingles, so only those prefixes are joined. Length and positional filters are applied in
the join; the suffix filter and the exact overlap are then computed once per remaining pair.

A shingle that occurs in only one document sorts first and cannot match, so it is only counted. Most
documents have only such shingles in their prefix and skip the join. Identical sets are deduplicated
before the join.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from reelmetrics.graph.components import find_component_roots
from reelmetrics.llm import workers
from reelmetrics.llm.blocks import LARGE_ROWS, Counts, TextBlocks
from reelmetrics.llm.documents import (
    doc_id,
    filter_kept_rows,
    row_key,
    materialize_and_clean_shuffles,
    valid_utf8_text,
)
from reelmetrics.llm.words import encode_utf8, window_hashes, word_hashes
from reelmetrics.operators.skew import Spread, salted_join
from reelmetrics.sources.scratch import release, materialized_row_count

# A token encodes its shingle's sort order: log frequency in these high bits, then the hash.
_FREQUENCY_BITS = 6
_SUFFIX_PARTS = 16
# Approximate limits on the sets and tokens per block when counting links within a component.
_BLOCK_SETS = 512
_BLOCK_TOKENS = 2**19
_TOKENS_AT_ONCE = 2048


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = False
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, component_size, kept, row_key`` per document.

    Words are compared after ASCII lowercasing. A document's shingle set contains its distinct
    n-grams of ``width`` words, or all its words as one shingle if it has fewer. Two documents are
    linked if their Jaccard similarity is at least ``threshold``. Null, empty and blank texts have
    no shingles and are never linked.

    ``component_id`` is the smallest id in the connected component, or null if all ids are null. One
    row with that id is ``kept`` per component. Identical rows are duplicates of each other.
    ``count_links`` adds ``n_links``: the number of other rows linked to a row, duplicates included.
    """
    join = JaccardJoin.of(docs, width, threshold)
    components = join.components(count_links)
    release(join.sets, join.postings)
    return components


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per :func:`near_duplicates` component, preserving all columns."""
    return filter_kept_rows(docs, near_duplicates(docs, width, threshold))


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus indexed for the similarity join.

    ``members`` has one row per document and ``sets`` one per distinct set that may have a link;
    their join key is ``fingerprint``. ``postings`` is an inverted index of the shared tokens in
    each set's prefix. Its ``reach`` is the number of shingles from that token to the set's end.
    """

    threshold: Fraction
    members: DataFrame
    sets: DataFrame
    postings: DataFrame

    @classmethod
    def of(
        cls, docs: DataFrame, width: int = 5, threshold: float = 0.8
    ) -> "JaccardJoin":
        """Count the shingles of all documents and index the prefixes."""
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "Shingles need a word, and a threshold lies above 0 and up to 1."
            )
        min_similarity = Fraction(threshold).limit_denominator(10**6)
        members = _build_shingle_sets(docs, width, min_similarity)
        sets = materialize_and_clean_shuffles(
            members.filter(col("fingerprint").isNotNull())
            .groupBy("fingerprint", "size", "prefix")
            .agg(any_value("tokens").alias("tokens"), F.min("row").alias("set_id")),
            LARGE_ROWS,
        )
        postings = sets.select(
            "set_id",
            "size",
            F.size("tokens").alias("shared"),
            posexplode(F.slice("tokens", 1, col("prefix"))).alias("position", "token"),
        ).selectExpr("token", "set_id", "size", "bigint(shared - position) AS reach")
        return cls(
            min_similarity, members, sets, materialize_and_clean_shuffles(postings)
        )

    def links(self) -> DataFrame:
        """Return ``left_set, right_set, jaccard`` for every link between distinct sets.

        Use :meth:`membership` to map sets to documents. A cluster of near-duplicates has a
        quadratic number of links; :meth:`components` avoids enumerating them.
        """
        candidates = self._candidates(
            self.postings, self.postings, "set_id < other_set_id"
        )
        return self._verify(candidates).toDF("left_set", "right_set", "jaccard")

    def membership(self) -> DataFrame:
        """Return ``doc_id, set_id`` for documents that may have a link. Equal sets share an id."""
        return self._linkable().select("doc_id", "set_id")

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links`` per row, counting other linked rows, duplicates included.

        Duplicates are counted without generating pairs, but every link between distinct sets is
        verified.
        """
        return self.components(count_links=True).select("doc_id", "n_links")

    def components(self, count_links: bool = False) -> DataFrame:
        """Compute the connected components described in :func:`near_duplicates`.

        Each set is first compared with the best candidate for each of its prefix tokens, which
        connects a cluster of near-duplicates in linear time. The full join then runs only between
        sets that are still in different components, so no link that could merge them is missed.
        """
        sort_key = struct(-col("reach") / col("size"), "set_id", "size", "reach")
        best_postings = (
            self.postings.groupBy("token")
            .agg(F.min(sort_key).alias("leader"), count("*").alias("sets"))
            .filter("sets > 1")
            .select("token", "leader.set_id", "leader.size", "leader.reach")
        )
        initial_pairs = self._candidates(
            self.postings, best_postings, "set_id != other_set_id"
        )
        links = self._verify(initial_pairs)
        roots = materialize_and_clean_shuffles(find_component_roots(links))

        remaining_pairs = self._candidates_across(roots, initial_pairs)
        if materialized_row_count(remaining_pairs):
            roots = materialize_and_clean_shuffles(
                find_component_roots(links.union(self._verify(remaining_pairs)))
            )
        labelled = self._labelled(roots, count_links)
        release(initial_pairs, links, remaining_pairs, roots)
        return labelled

    def _candidates_across(
        self, roots: DataFrame, checked_pairs: DataFrame
    ) -> DataFrame:
        """Return unchecked candidate pairs whose sets are in different components.

        One set in each pair must be outside the component with the most postings for their token,
        so pairs within that component are never generated. Postings whose reach is too short even
        for the token's smallest set are also pruned, e.g. when many pages share only a template.
        """
        postings = materialize_and_clean_shuffles(_with_root(self.postings, roots))
        token_stats = (
            postings.groupBy("token", "root")
            .agg(count("*").alias("sets"), F.min("size").alias("size"))
            .groupBy("token")
            .agg(
                F.max(struct("sets", "root"))["root"].alias("main_root"),
                F.min("size").alias("least_size"),
                count("*").alias("roots"),
            )
            .filter("roots > 1")
        )
        can_meet_threshold = _meets_threshold(
            col("reach"), col("size"), col("least_size"), self.threshold
        )
        minority_postings = (
            salted_join(postings, token_stats, "token")
            .filter((col("root") != col("main_root")) & can_meet_threshold)
            .select(*postings.columns)
        )
        candidates = self._candidates(
            postings, minority_postings, "root != other_root", checked_pairs
        )
        release(postings)
        return candidates

    def _candidates(
        self,
        postings: DataFrame,
        other_postings: DataFrame,
        pair_condition: str,
        checked_pairs: DataFrame | None = None,
    ) -> DataFrame:
        """Return distinct pairs ``a, b`` that share a token and pass length and positional filters.

        The smaller reach at the first common token is an upper bound on the overlap of two sets.
        """
        other_postings = other_postings.withColumnsRenamed(
            {
                name: f"other_{name}"
                for name in other_postings.columns
                if name != "token"
            }
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = col("size"), col("other_size")
        length_filter = least(*sizes) * denominator >= greatest(*sizes) * numerator
        positional_filter = _meets_threshold(
            least("reach", "other_reach"), *sizes, self.threshold
        )
        pairs = (
            salted_join(postings, other_postings, "token")
            .filter(expr(pair_condition) & length_filter & positional_filter)
            .selectExpr(
                "least(set_id, other_set_id) AS a",
                "greatest(set_id, other_set_id) AS b",
            )
            .distinct()
        )
        return materialize_and_clean_shuffles(
            pairs
            if checked_pairs is None
            else pairs.join(checked_pairs, ["a", "b"], "left_anti")
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return ``a, b, jaccard`` for the candidate pairs that meet the threshold."""
        threshold = self.threshold
        pairs = candidates
        for side in "ab":
            set_struct = struct("size", "prefix", "tokens").alias(f"set_{side}")
            sets = self.sets.select(col("set_id").alias(side), set_struct)
            pairs = Spread.of(candidates, side).join(pairs, sets)

        def verify_batch(batch: pa.RecordBatch) -> list:
            set_pairs = zip(
                _iter_token_sets(batch["set_a"]), _iter_token_sets(batch["set_b"])
            )
            return [
                batch["a"],
                batch["b"],
                [_jaccard_similarity(*pair, threshold) for pair in set_pairs],
            ]

        verified = workers.map_chunks(
            pairs, verify_batch, "a long, b long, jaccard double"
        )
        return materialize_and_clean_shuffles(verified.filter("jaccard IS NOT NULL"))

    def _linkable(self) -> DataFrame:
        members = self.members.drop("tokens", "prefix").filter(
            "fingerprint IS NOT NULL"
        )
        return salted_join(
            members, self.sets.select("fingerprint", "set_id"), "fingerprint"
        )

    def _links_of_sets(self, linkable: DataFrame) -> DataFrame:
        """Return ``set_id, n_links``: the number of other rows linked to each row of a set.

        Links never cross components, so each component is split into blocks, and one task computes
        all overlaps for a pair of blocks by matrix multiplication. This avoids a row per set pair.
        """
        threshold = self.threshold
        row_counts = materialize_and_clean_shuffles(
            linkable.groupBy("root", "set_id", "size").agg(count("*").alias("rows"))
        )
        num_blocks = ceil(
            greatest(count("*") / _BLOCK_SETS, F.sum("size") / _BLOCK_TOKENS)
        )
        component_stats = row_counts.groupBy("root").agg(
            num_blocks.alias("blocks"), count("*").alias("sets")
        )
        block_pairs = (
            salted_join(row_counts, component_stats.filter("sets > 1"), "root")
            .join(self.sets.select("set_id", "tokens"), "set_id")
            .groupBy(
                "root", "blocks", pmod(xxhash64("set_id"), col("blocks")).alias("block")
            )
            .agg(collect_list(struct("set_id", "size", "rows", "tokens")).alias("sets"))
            .selectExpr(
                "root", "block", "sets", "explode(sequence(0L, blocks - 1)) AS other"
            )
            .groupBy("root", least("block", "other"), greatest("block", "other"))
            .agg(collect_list("sets").alias("blocks"))
        )

        def count_batch_links(batch: pa.RecordBatch) -> np.ndarray:
            return np.hstack(
                [_count_block_links(pair.values, threshold) for pair in batch["blocks"]]
            )

        link_counts = workers.map_chunks(
            block_pairs.select("blocks"), count_batch_links, "set_id long, n_links long"
        )
        counts_with_duplicates = link_counts.union(
            row_counts.selectExpr("set_id", "rows - 1")
        )
        totals = materialize_and_clean_shuffles(
            counts_with_duplicates.groupBy("set_id").agg(
                F.sum("n_links").alias("n_links")
            )
        )
        release(row_counts)
        return totals

    def _labelled(self, roots: DataFrame, count_links: bool) -> DataFrame:
        linkable = materialize_and_clean_shuffles(
            _with_root(materialize_and_clean_shuffles(self._linkable()), roots)
        )
        if count_links:
            linkable = materialize_and_clean_shuffles(
                salted_join(linkable, self._links_of_sets(linkable), "set_id")
            )
        canonical_row = F.min(
            struct(col("doc_id").isNull(), "doc_id", "row_key", "row")
        ).alias("first")
        components = linkable.groupBy("root").agg(
            canonical_row, count("*").alias("component_size")
        )
        # Materializing both sides lets AQE also split skewed groups too small to be salted.
        linked = salted_join(
            linkable, materialize_and_clean_shuffles(components), "root"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "first.doc_id AS component_id",
            "component_size",
            "row = first.row AS kept",
            "row_key",
            *(["n_links"] if count_links else []),
        )
        singletons = self.members.filter("fingerprint IS NULL").selectExpr(
            "doc_id",
            "size",
            "doc_id",
            "1L",
            "true",
            "row_key",
            *(["0L"] if count_links else []),
        )
        return linked.union(singletons)


def _build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return every document with its shingle set ``size`` and a unique ``row`` number.

    Documents with enough shared shingles to meet the threshold also get a ``fingerprint``, the
    sorted ``tokens`` of those shingles, and ``prefix``, the number of those tokens in the prefix.
    """

    def extract_shingles(batch: pa.RecordBatch) -> list[np.ndarray]:
        hashed_docs = (word_hashes(text.lower()) for text in encode_utf8(batch["text"]))
        return [
            workers.distinct(window_hashes(hashes, min(width, len(hashes) or 1)))
            for hashes in hashed_docs
        ]

    def build_set_columns(batch: pa.RecordBatch, shared_counts: Counts) -> list:
        shingles = extract_shingles(batch)
        sets = [
            _build_shingle_set(*pair, threshold)
            for pair in zip(shingles, shared_counts.look_up(shingles))
        ]
        return [batch["doc_id"], batch["row_key"], *map(list, zip(*sets))]

    blocks = TextBlocks.store(docs.select(doc_id(), row_key(), valid_utf8_text()))
    frequencies = blocks.count(
        lambda batch: Counts.of(extract_shingles(batch)), lambda total: total > 1
    )
    shingle_sets = blocks.map(
        build_set_columns,
        "doc_id long, row_key string, size long, "
        "fingerprint string, prefix int, tokens array<long>",
        given=frequencies,
    )
    members = materialize_and_clean_shuffles(
        shingle_sets.withColumn("row", monotonically_increasing_id()), LARGE_ROWS
    )
    release(blocks.table, frequencies)
    return members


def _build_shingle_set(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> tuple:
    is_shared = frequencies > 0
    min_overlap = -(-len(shingles) * threshold.numerator // threshold.denominator)
    prefix_length = np.count_nonzero(is_shared) - min_overlap + 1
    if prefix_length < 1 or not len(shingles):
        return len(shingles), None, None, None
    log_frequencies = np.log2(frequencies[is_shared] - 1).astype(np.uint64)
    tokens = (
        log_frequencies << 64 - _FREQUENCY_BITS | shingles[is_shared] >> _FREQUENCY_BITS
    ) >> 1
    return (
        len(shingles),
        xxh3_128_hexdigest(shingles),
        prefix_length,
        np.sort(tokens).view(np.int64),
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's set; a set without links is its own root."""
    joined = salted_join(
        df, roots.selectExpr("node AS set_id", "root"), "set_id", how="left"
    )
    return joined.withColumn("root", coalesce("root", "set_id"))


def _meets_threshold(
    overlap: int | Column, size: int | Column, other: int | Column, threshold: Fraction
):
    """Check whether the overlap and set sizes meet the Jaccard threshold, in integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (size + other - overlap) * threshold.numerator
    )


def _count_block_links(blocks: pa.ListArray, threshold: Fraction) -> np.ndarray:
    """Return two arrays: the set ids of both blocks, and their linked row counts in the other one.

    A single block is compared with itself, excluding each set's own rows.
    """
    block = blocks[0].values
    other_block = blocks[-1].values
    (ids, sizes, row_counts), (other_ids, other_sizes, other_row_counts) = (
        [side.field(name).to_numpy() for name in ("set_id", "size", "rows")]
        for side in (block, other_block)
    )
    overlaps = _pairwise_overlaps(block.field("tokens"), other_block.field("tokens"))
    is_link = _meets_threshold(overlaps, sizes[:, None], other_sizes, threshold)
    is_link &= ids[:, None] != other_ids
    link_counts = [ids, is_link @ other_row_counts], [other_ids, row_counts @ is_link]
    return np.hstack(link_counts[: len(blocks)])


def _pairwise_overlaps(sets: pa.ListArray, other_sets: pa.ListArray) -> np.ndarray:
    """Return the matrix of intersection sizes between ``sets`` and ``other_sets``."""
    sides = []
    for token_sets in (sets, other_sets):
        tokens = token_sets.flatten().to_numpy()
        order = np.argsort(tokens)
        set_indices = np.repeat(
            np.arange(len(token_sets)), token_sets.value_lengths().to_numpy()
        )
        sides.append((tokens[order], set_indices[order], len(token_sets)))
    common_tokens = np.intersect1d(
        *(workers.distinct(side[0]) for side in sides), assume_unique=True
    )
    overlaps = np.zeros((len(sets), len(other_sets)), np.int64)
    for start in range(0, len(common_tokens), _TOKENS_AT_ONCE):
        left, right = (
            _incidence_matrix(*side, common_tokens[start : start + _TOKENS_AT_ONCE])
            for side in sides
        )
        overlaps += (left @ right.T).astype(np.int64)
    return overlaps


def _incidence_matrix(
    tokens: np.ndarray, set_indices: np.ndarray, num_sets: int, query_tokens: np.ndarray
) -> np.ndarray:
    """Build a 0/1 membership matrix of sets by query tokens. Both token arrays must be sorted."""
    token_range = slice(
        np.searchsorted(tokens, query_tokens[0]),
        np.searchsorted(tokens, query_tokens[-1], "right"),
    )
    columns = np.searchsorted(query_tokens, tokens[token_range])
    is_match = query_tokens[columns] == tokens[token_range]
    matrix = np.zeros((num_sets, len(query_tokens)), np.float32)
    matrix[set_indices[token_range][is_match], columns[is_match]] = 1
    return matrix


def _iter_token_sets(column: pa.StructArray) -> zip:
    sizes, prefix_lengths, tokens = column.flatten()
    return zip(
        sizes.to_pylist(),
        prefix_lengths.to_pylist(),
        tokens.to_numpy(zero_copy_only=False),
    )


def _jaccard_similarity(
    token_set: tuple, other: tuple, threshold: Fraction
) -> float | None:
    """Return the Jaccard similarity of two sets, or None if it is below the threshold."""
    (size, prefix_length, tokens), (other_size, other_prefix_length, other_tokens) = (
        token_set,
        other,
    )
    split_token = min(tokens[prefix_length - 1], other_tokens[other_prefix_length - 1])
    (head, suffix), (other_head, other_suffix) = (
        np.split(side, [np.searchsorted(side, split_token, "right")])
        for side in (tokens, other_tokens)
    )
    overlap = _intersection_size(head, other_head)
    if not _meets_threshold(
        overlap + _overlap_upper_bound(suffix, other_suffix),
        size,
        other_size,
        threshold,
    ):
        return None
    overlap += _intersection_size(suffix, other_suffix)
    if not _meets_threshold(overlap, size, other_size, threshold):
        return None
    return overlap / (size + other_size - overlap)


def _overlap_upper_bound(tokens: np.ndarray, other_tokens: np.ndarray) -> int:
    """Compute the suffix filter bound: split both at the same pivots and sum the smaller sizes."""
    pivots = tokens[:: len(tokens) // _SUFFIX_PARTS + 1]
    lengths = (
        np.diff(np.searchsorted(side, pivots), prepend=0, append=len(side))
        for side in (tokens, other_tokens)
    )
    return int(np.minimum(*lengths).sum())


def _intersection_size(tokens: np.ndarray, other_tokens: np.ndarray) -> int:
    return len(np.intersect1d(tokens, other_tokens, assume_unique=True))
