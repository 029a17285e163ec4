import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, raise_error, when

from reelmetrics.llm import exact_dedup, jaccard, queries
from reelmetrics.llm.blocks import Counts, TextBlocks
from reelmetrics.llm.substring_dedup import remove_repeats
from reelmetrics.llm.words import encode_utf8, word_hashes
from tests.llm import corpora
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def test_exact_duplicate_groups_match_reference_sql(spark, corpus_dir):
    expected = corpora.sql(corpus_dir, "documents", queries.EXACT_DUPLICATE_GROUPS_SQL)
    assert_same_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_full_hash_is_computed_only_when_length_and_prefix_match(
    spark, tmp_path, monkeypatch
):
    prefix = "x" * 200
    texts = [
        prefix + "A",
        prefix + "a",
        prefix + "b",
        "alone" + prefix[4:],
        "alone in its length",
    ]
    original_hash = exact_dedup.content_hash()
    guarded_hash = when(
        col("text").startswith("alone"), raise_error("hashed")
    ).otherwise(original_hash)
    monkeypatch.setattr(exact_dedup, "content_hash", lambda: guarded_hash)
    result = exact_dedup.exact_duplicates(
        create_documents_df(spark, tmp_path, list(enumerate(texts)))
    )
    singletons = [(doc_id, doc_id, 1, True) for doc_id in (2, 3, 4)]
    assert rows_of(result) == [(0, 1, 2, False), (1, 1, 2, True), *singletons]


def test_exact_dedup_keeps_one_row_from_skewed_group(spark, tmp_path, as_if_huge):
    rows = [(doc_id, "Same text") for doc_id in range(300)] + [(500, "same TEXT")] * 300
    docs = create_documents_df(
        spark, tmp_path, [*rows, (500, "another text"), (None, "a third")]
    )
    deduplicated = exact_dedup.drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(None, "a third"), (500, "another text"), (500, "same TEXT")]
    assert rows_of(deduplicated.select("doc_id", "text")) == expected


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir):
    result = rows_of(queries.near_duplicate_groups(spark, corpus_dir).drop("n_links"))
    expected = corpora.jaccard_components(read_document_rows(corpus_dir))
    assert_same_rows([row[:4] for row in result], expected)
    assert sum(size for *_, size, is_kept in result if is_kept) == len(result)
    assert all(
        doc_id == component for doc_id, _, component, _, is_kept in result if is_kept
    )


def drifting_copies() -> list[tuple]:
    """Generate near-duplicate chains and clusters around the threshold, using small vocabularies for overlap."""
    rng, texts = random.Random(0), []
    for cluster_id in range(25):
        members = [
            random_text(
                cluster_id,
                rng.choice([6, 14, 40, 120]),
                vocabulary=rng.choice([3, 500]),
            )
        ]
        for _ in range(rng.randrange(14)):
            parent = rng.choice(members)
            extended = f"{parent} {random_text(rng.randrange(3), rng.randrange(1, 12))}"
            edited = apply_random_edits(parent, rng.randrange(6), rng.randrange(3))
            members.append(rng.choice([extended, edited]))
        texts += members
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, threshold", [(5, Fraction(4, 5)), (2, Fraction(3, 5))])
def test_jaccard_join_finds_all_links_near_threshold(
    spark, tmp_path, in_small_pieces, width, threshold
):
    rows = drifting_copies()
    join = jaccard.JaccardJoin.of(
        create_documents_df(spark, tmp_path, rows), width, float(threshold)
    )
    components = join.components().drop("kept", "row_key")
    assert_same_rows(components, corpora.jaccard_components(rows, width, threshold))

    set_id_by_doc = dict(rows_of(join.membership()))
    links = corpora.similar_pairs(
        [corpora.shingle_set(text, width) for _, text in rows], threshold
    )
    expected = {
        (*sorted([set_id_by_doc[i], set_id_by_doc[j]]), s)
        for (i, j), s in links.items()
        if s < 1
    }
    assert float(threshold) in links.values()
    assert_same_rows(join.links(), expected)


@pytest.mark.parametrize("make_rows", [drifting_copies, corpora.odd_rows, list])
def test_link_counts_match_brute_force(spark, tmp_path, as_if_huge, make_rows):
    rows = make_rows()
    links = corpora.similar_pairs(
        [corpora.shingle_set(row[1], 5) for row in rows], Fraction(4, 5)
    )
    counts = Counter(node for link in links for node in link)
    result = jaccard.JaccardJoin.of(
        create_documents_df(spark, tmp_path, rows)
    ).link_counts()
    assert_same_rows(result, [(row[0], counts[i]) for i, row in enumerate(rows)])


def test_near_duplicate_groups_count_every_link_across_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 4)
    texts = [text for _, text in drifting_copies()]
    texts += [apply_random_edits(random_text(7, 2500), i % 12, 2) for i in range(15)]
    links = corpora.similar_pairs(
        [corpora.shingle_set(text, 5) for text in texts], Fraction(4, 5)
    )
    counts = Counter(node for link in links for node in link)
    data_dir = corpora.write_documents(tmp_path, list(enumerate(texts)))
    result = queries.near_duplicate_groups(spark, data_dir).select("doc_id", "n_links")
    assert_same_rows(result, [(i, counts[i]) for i in range(len(texts))])


def test_verification_scales_linearly_for_large_near_duplicate_group(
    spark, tmp_path, as_if_huge, monkeypatch
):
    verified_pairs = []
    original_verify = jaccard.JaccardJoin._verify

    def verify_spy(join, candidates):
        verified_pairs.extend(rows_of(candidates))
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard.JaccardJoin, "_verify", verify_spy)
    rows = [
        (doc_id, apply_random_edits(random_text(0, 200), doc_id, 2))
        for doc_id in range(600)
    ]
    rows += [
        (doc_id, random_text(0, 60) + " " + random_text(doc_id, 60))
        for doc_id in range(600, 900)
    ]
    deduplicated = jaccard.drop_near_duplicates(
        create_documents_df(spark, tmp_path, rows)
    )
    assert rows_of(deduplicated.select("doc_id")) == [
        (doc_id,) for doc_id in [0, *range(600, 900)]
    ]
    assert len(set(verified_pairs)) == len(verified_pairs) < 5 * 600


def test_shared_template_just_below_threshold_avoids_join_explosion(
    spark, tmp_path, monkeypatch
):
    join_sizes = []
    original_candidates = jaccard.JaccardJoin._candidates

    def candidates_spy(join, postings, other_postings, *args):
        join_sizes.append(postings.join(other_postings, "token").count())
        return original_candidates(join, postings, other_postings, *args)

    monkeypatch.setattr(jaccard.JaccardJoin, "_candidates", candidates_spy)
    rows = [
        (doc_id, f"{random_text(0, 89)} {random_text(doc_id, 15, 10**9)}")
        for doc_id in range(1, 1001)
    ]
    assert (
        jaccard.near_duplicates(create_documents_df(spark, tmp_path, rows))
        .filter("kept")
        .count()
        == 1000
    )
    assert 0 < sum(join_sizes) < 10 * 1000


def test_suffix_filter_bounds_overlap_and_prunes():
    rng = np.random.default_rng(0)
    for _ in range(200):
        left, right = (
            np.unique(rng.integers(0, 90, rng.integers(0, 80))) for _ in range(2)
        )
        assert jaccard._overlap_upper_bound(left, right) >= len(
            np.intersect1d(left, right)
        )
    assert jaccard._overlap_upper_bound(np.arange(100), np.arange(90, 190)) < 20


def remove_duplicate_spans(rows: list[tuple], window: int) -> list[tuple]:
    results = []
    for row, duplicate_positions in zip(
        rows, corpora.duplicate_word_positions(rows, window)
    ):
        words = split_words(row[1])
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        results.append(
            (row[0], len(words), len(duplicate_positions), deduplicated_text)
        )
    return results


def test_repeated_passages_match_brute_force(spark, corpus_dir):
    expected = remove_duplicate_spans(read_document_rows(corpus_dir), 35)
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_same_rows(queries.repeated_passages(spark, corpus_dir), digests)


def test_detects_repeats_at_any_offset_unless_shorter_than_window(spark, tmp_path):
    rows, expected = [], {}
    for offset in range(19):
        for length in (34, 35, 36):
            passage = random_text(1000 * length + offset, length)
            for prefix_len, suffix_len in ((offset, 0), (offset * 7 % 18, 20)):
                padding = [
                    f"own{len(rows)}_{i}" for i in range(prefix_len + suffix_len)
                ]
                expected[len(rows)] = (
                    [(prefix_len, prefix_len + length)] if length >= 35 else []
                )
                rows.append(
                    (
                        len(rows),
                        " ".join(
                            [*padding[:prefix_len], passage, *padding[prefix_len:]]
                        ),
                    )
                )
    result = remove_repeats(create_documents_df(spark, tmp_path, rows)).collect()
    assert {row.doc_id: list(map(tuple, row.repeats)) for row in result} == expected


@pytest.mark.parametrize("window, vocabulary", [(1, 9000), (8, 3), (13, 2)])
def test_removes_overlapping_and_high_frequency_repeats(
    spark, tmp_path, in_small_pieces, window, vocabulary
):
    rows = [
        (doc_id, random_text(doc_id, doc_id % 60, vocabulary)) for doc_id in range(200)
    ]
    rows += [
        (doc_id, f"first{doc_id} {random_text(0, 20)} last{doc_id}")
        for doc_id in range(200, 300)
    ]
    result = remove_repeats(create_documents_df(spark, tmp_path, rows), window).drop(
        "repeats"
    )
    assert_same_rows(result, remove_duplicate_spans(rows, window))


@pytest.mark.parametrize("fan_out", [100, 2], ids=["direct", "two levels of relays"])
def test_counts_are_correct_after_task_retries(
    spark, tmp_path, in_small_pieces, monkeypatch, fan_out
):
    monkeypatch.setattr("reelmetrics.llm.blocks._FAN_OUT", fan_out)
    rows = [(doc_id, "hot " + random_text(doc_id, 30, 2000)) for doc_id in range(300)]
    blocks = TextBlocks.store(
        create_documents_df(spark, tmp_path, rows).select("doc_id", "text")
    )

    def count_words_on_retry(block):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")
        return Counts.of([word_hashes(text) for text in encode_utf8(block["text"])])

    def look_up_frequencies(block, totals):
        return [
            block["doc_id"],
            totals.look_up([word_hashes(t) for t in encode_utf8(block["text"])]),
        ]

    totals = blocks.count(count_words_on_retry, lambda total: total > 0)
    word_counts = Counter(word for _, text in rows for word in text.split())
    expected = [
        (doc_id, [word_counts[word] for word in text.split()]) for doc_id, text in rows
    ]
    assert (
        rows_of(
            blocks.map(look_up_frequencies, "doc_id long, seen array<long>", totals)
        )
        == expected
    )
