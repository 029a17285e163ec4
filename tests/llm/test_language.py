import random
import zlib

import pytest

from reelmetrics.llm import queries
from reelmetrics.llm.language import LanguageModel
from tests.llm.corpora import create_documents_df, read_document_rows, write_documents
from tests.support import get_executed_plan, rows_of


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def predictions(spark, medium_dir) -> list[tuple]:
    return rows_of(queries.language_predictions(spark, medium_dir))


def test_predictions_ignore_sources_and_held_out_labels(
    spark, predictions, medium_dir, tmp_path
):
    rows = [
        (doc_id, text, "xx" if is_held_out(doc_id) else lang, "elsewhere")
        for doc_id, text, lang, *_ in read_document_rows(medium_dir)
    ]
    modified_dir = write_documents(tmp_path, rows)
    assert rows_of(queries.language_predictions(spark, modified_dir)) == predictions


def test_predicts_known_language_or_und_for_every_row(spark, corpus_dir):
    rows = read_document_rows(corpus_dir)
    result = rows_of(queries.language_predictions(spark, corpus_dir))
    undetermined = [(row[0], not any(map(str.isalpha, row[1] or ""))) for row in rows]
    assert rows_of((row[0], row[2] == "und") for row in result) == rows_of(undetermined)
    assert {row[2] for row in result} <= {row[2] for row in rows} - {None} | {"und"}
    assert all(0 <= row[3] <= 1 for row in result)


def test_texts_far_from_all_centroids_are_rejected(spark, small_dir, tmp_path):
    model = LanguageModel.fit(spark.read.parquet(f"{small_dir}/documents.parquet"), 50)
    assert len(model.centroids) > 2 * len(model.languages)
    german = max(
        (row[1] for row in read_document_rows(small_dir) if row[2] == "de"), key=len
    )
    # The gibberish is synthetic test data.
    gibberish = "".join(
        random.Random(0).choices("abcdefghijklmnopqrstuvwxyz    ", k=900)
    )
    russian = "Это текст на другом языке. " * 20
    texts = ["1 " * 600_000 + german, german[:80], russian, gibberish, None]
    docs = create_documents_df(
        spark, tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    accepted = model.accept(docs)
    assert accepted.columns == docs.columns
    assert get_executed_plan(accepted).count("ArrowEvalPython") == 1
    assert rows_of(accepted.select("doc_id", "lang")) == [(0, "de"), (1, "de")]


def test_long_training_outlier_does_not_affect_rejections(spark, small_dir, tmp_path):
    # The outlier texts are synthetic test data.
    outliers = [(-1, "zqx jvk wqz " * 80, "en"), (-2, "kkz xxq vvj " * 200, "en")]
    long_outlier = (-3, "qqj zzv xkx " * 20_000, "en")
    rows = [row[:3] for row in read_document_rows(small_dir)]

    def get_rejected_ids(subdir: str, training_rows: list[tuple]) -> set[int]:
        model = LanguageModel.fit(
            create_documents_df(spark, tmp_path / subdir, training_rows)
        )
        return {
            row.doc_id for row in model.identify(eval_docs).filter("rejected").collect()
        }

    for subdir in ("without", "with"):
        (tmp_path / subdir).mkdir()
    eval_docs = create_documents_df(spark, tmp_path, [*rows, *outliers, long_outlier])
    expected = get_rejected_ids("without", rows)
    assert {-1, -2, -3} <= expected
    assert get_rejected_ids("with", [*rows, long_outlier]) == expected


def test_without_labels_only_texts_without_letters_are_rejected(spark, tmp_path):
    docs = create_documents_df(spark, tmp_path, [(1, "some words"), (2, "42")])
    expected = [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    assert rows_of(LanguageModel.fit(docs).identify(docs)) == expected
