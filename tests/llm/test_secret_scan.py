import hashlib
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmetrics.llm import queries, trigrams
from reelmetrics.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    search_index,
)
from tests.llm.corpora import create_documents_df, read_document_rows, write_documents
from tests.support import assert_same_rows, rows_of

SECRET_NAME_PATTERN = "(password|passwd|secret|token|api_?key)"
ASSIGNMENT_PATTERN = (
    rf"""(?ai){SECRET_NAME_PATTERN}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)

# All of these credentials are fake test data.
SECRET_SAMPLES = [
    "😀é PassWord = 'hunter22' and APIKEY:abcdef",
    "token: token: abcdefgh, secret=short, paſsword=notmatched",
    "AKIA" + "A" * 15 + " AKIA" + "B" * 16 + " akia" + "C" * 16,
    "api_key=" + "0f" * 12 + " " + "a" * 23,
    "passwd=AKIA" + "1" * 24,
    "ghp_" + "x" * 36 + " https://user:madeup@example.org",
]


def expected_scan_result(doc_id: int | None, text: str | None) -> tuple:
    rules = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()
    return (
        doc_id,
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        digest,
    )


def build_shard(texts: list[str]) -> trigrams.Shard:
    block = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    column_names = ["doc_ids", "texts", "trigrams", "starts", "postings"]
    return trigrams.Shard(
        pa.record_batch(trigrams._index_shard(block), names=column_names), 0
    )


def test_base_rule_spans_match_full_scan(spark, corpus_dir):
    expected = [
        expected_scan_result(*row[:2]) for row in read_document_rows(corpus_dir)
    ]
    assert_same_rows(queries.secret_spans(spark, corpus_dir).drop("spans"), expected)


def test_detects_sample_secrets_with_code_point_offsets(spark, tmp_path):
    data_dir = write_documents(tmp_path, list(enumerate(SECRET_SAMPLES)))
    result = rows_of(queries.secret_spans(spark, data_dir))
    assert [row[:5] for row in result] == [
        expected_scan_result(*row) for row in enumerate(SECRET_SAMPLES)
    ]
    assert [row[5] for row in result] == [
        "assign:3:23,assign:29:42",
        "",
        "access:20:40",
        "assign:0:32,hex:8:32",
        "assign:0:35,access:7:35,hex:11:35",
        "github:0:40,url_password:46:61",
    ]


def test_persisted_index_supports_new_rules(spark, tmp_path, in_small_pieces):
    rows = [
        (doc_id, f"ticket T-{doc_id:04d}" if doc_id % 50 else "none")
        for doc_id in range(200)
    ]
    trigrams.build_index(create_documents_df(spark, tmp_path, rows)).write.parquet(
        str(tmp_path / "index")
    )
    result = search_index(
        spark.read.parquet(str(tmp_path / "index")), [SecretRule("ticket", r"T-01\d+")]
    )
    expected = [(doc_id, int(doc_id > 100 and doc_id != 150)) for doc_id in range(200)]
    assert rows_of(result.selectExpr("doc_id", "size(secrets)")) == expected


def test_only_rules_without_required_trigrams_need_full_scan():
    shard = build_shard(["plain words", *SECRET_SAMPLES])
    candidates = {
        rule.kind: shard.candidates(
            trigrams.build_trigram_query(re.compile(rule.pattern))
        ).tolist()
        for rule in BASE_RULES + FORMAT_RULES
    }
    assert [kind for kind, indices in candidates.items() if 0 in indices] == ["hex"]
    assert (candidates["assign"], candidates["access"]) == ([1, 2, 4, 5], [3, 5])


ATOMS = st.sampled_from([*"abkSé", "abk", "ska", "[ab]", "[^a]", ".", r"\b", "(?!b)"])
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds("(?{}:{})".format, st.sampled_from(["i", "ai", "u"]), inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{1,3}?"])
    ),
    max_leaves=7,
)


@given(PATTERNS, st.randoms(use_true_random=True))
@settings(max_examples=400, deadline=None, database=None)
def test_trigram_query_has_no_false_negatives(pattern, rng):
    parts = [
        "a",
        "b",
        "k",
        "K",
        "\N{KELVIN SIGN}",
        "S",
        "ſ",
        "é",
        "É",
        " ",
        "abk",
        "ska",
        "ſKA",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(7))) for _ in range(150)]
    compiled = re.compile(pattern)
    candidates = build_shard(texts).candidates(trigrams.build_trigram_query(compiled))
    assert {i for i, text in enumerate(texts) if compiled.search(text)} <= set(
        candidates
    )
