import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelmetrics.llm import mixing, queries
from reelmetrics.llm.mixing import Mixture, MixtureTarget
from tests.llm.corpora import create_documents_df, read_document_rows, split_words
from tests.support import assert_same_rows, get_executed_plan, rows_of

TARGET_SHARES = {
    "topic": {"legal": 0.3, "general": 0.7},
    "lang": {"en": 0.6, "de": 0.4},
    "source": {"web": 0.4, "books": 0.35, "news": 0.25},
}


def skewed_rows() -> list[tuple]:
    """Generate rows skewed toward one source, with language and topic correlated with source."""
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", "news"], [7, 2, 1])[0]
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        word = (
            "Copyright "
            if rng.random() < (0.4 if source == "books" else 0.15)
            else "word "
        )
        rows.append((doc_id, word * rng.randrange(5, 15), lang, source))
    return rows


def test_calibration_matches_all_target_marginals(spark, tmp_path):
    docs = create_documents_df(spark, tmp_path, skewed_rows())
    targets = {name: MixtureTarget(shares) for name, shares in TARGET_SHARES.items()}
    mixture = Mixture(
        targets, 0.2, {"topic": mixing.keyword_topic(col("text"))}, tolerance=1e-3
    )
    result = mixture.calibrate(docs).toPandas()
    token_budget = 0.2 * result.n_tokens.sum()
    for name, shares in TARGET_SHARES.items():
        expected_shares = (result.n_tokens * result.probability).groupby(
            result[name]
        ).sum() / token_budget
        sampled_shares = (result.n_tokens * result.sampled).groupby(
            result[name]
        ).sum() / token_budget
        assert expected_shares.to_dict() == pytest.approx(shares, abs=1e-3)
        assert sampled_shares.to_dict() == pytest.approx(shares, abs=0.05)

    # Raking multiplies by one factor per category, so log probabilities are sums of main effects.
    log_probs = np.log(
        result.groupby(list(TARGET_SHARES)).probability.first().to_numpy()
    ).reshape(2, 2, 3)
    main_effects = sum(
        log_probs.mean(axes, keepdims=True) for axes in [(0, 1), (0, 2), (1, 2)]
    )
    assert log_probs == pytest.approx(main_effects - 2 * log_probs.mean())


def test_fully_samples_rare_source_and_excludes_zero_weight_source(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 2)
    monkeypatch.setattr(mixing, "_MOST_BROADCAST_CELLS", 2)
    sources = ["web"] * 800 + ["rare"] * 10 + [None] * 190
    docs = create_documents_df(
        spark, tmp_path, [(i, "a b", "en", source) for i, source in enumerate(sources)]
    )
    mixture = Mixture(
        {"source": MixtureTarget({"web": 1, "rare": 1, "absent": 5}, other=0)}, 0.4
    )
    calibrated = mixture.calibrate(docs)
    sampling_rates = calibrated.select("source", "probability").distinct()
    assert_same_rows(sampling_rates, [(None, 0.0), ("rare", 1.0), ("web", 0.25)])
    sample = mixture.sample(docs)
    assert sample.columns == docs.columns
    assert rows_of(sample.select("doc_id")) == rows_of(
        calibrated.where("sampled").select("doc_id")
    )
    assert not any(
        keyword in get_executed_plan(sample)
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )


def test_assigns_sampling_probability_to_every_row(spark, corpus_dir):
    result = queries.source_mixture(spark, corpus_dir).select(
        "doc_id", "n_tokens", "probability"
    )
    result = rows_of(result)
    expected = [
        (row[0], len(split_words(row[1]))) for row in read_document_rows(corpus_dir)
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= probability <= 1 for *_, probability in result)
    expected_sampled_tokens = sum(n * probability for _, n, probability in result)
    total_tokens = sum(n for _, n in expected)
    assert 0.45 * total_tokens <= expected_sampled_tokens <= 0.501 * total_tokens
