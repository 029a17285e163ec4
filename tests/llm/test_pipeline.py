from pathlib import Path

import corpus_pipeline
from reelmetrics.llm.documents import materialize_and_clean_shuffles
from reelmetrics.sources.scratch import CHECKPOINT_DIR
from tests.llm import corpora
from tests.llm.corpora import read_document_rows
from tests.support import rows_of


def test_each_stage_retains_expected_input_rows(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_and_clean_shuffles(stage(spark, docs, corpus_dir))
        assert docs.columns == columns
        stage_outputs.append(rows_of(docs.select("doc_id", "text")))
    language_filtered, exact_deduped, near_deduped, sampled = stage_outputs

    rows_with_letters = [
        row
        for row in read_document_rows(corpus_dir)
        if any(map(str.isalpha, row[1] or ""))
    ]
    assert (
        len(rows_with_letters) - 4 <= len(language_filtered) <= len(rows_with_letters)
    )
    max_id_by_text = {
        corpora.ascii_lower(text): doc_id for doc_id, text in language_filtered
    }
    normalized = [(corpora.ascii_lower(text), doc_id) for doc_id, text in exact_deduped]
    assert rows_of(normalized) == rows_of(max_id_by_text.items())
    canonical_ids = [
        (i,)
        for i, _, component, _ in corpora.jaccard_components(exact_deduped)
        if i == component
    ]
    assert [row[:1] for row in near_deduped] == canonical_ids
    assert set(sampled) <= set(near_deduped) and len(sampled) >= len(near_deduped) / 4

    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert rows_of(encoded.select("doc_id", "lossless")) == [
        (doc_id, True) for doc_id, _ in sampled
    ]


def test_pipeline_outputs_token_ids_and_cleans_up_intermediate_tables(spark, small_dir):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_tables = set(checkpoint_dir.glob("scratch-*/rows"))
    result = corpus_pipeline.run(spark, small_dir).toArrow()
    assert len(set(checkpoint_dir.glob("scratch-*/rows")) - existing_tables) == 1
    assert result.column_names == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "lossless",
    ]
    assert 0.3 < result.num_rows / len(read_document_rows(small_dir)) < 0.7
    assert [len(ids) for ids in result["token_ids"]] == result["n_tokens"].to_pylist()
