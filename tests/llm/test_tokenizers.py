import base64
import hashlib
import itertools
import json
import os
import struct
import sys
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmetrics.llm import byte_bpe, queries, recipe
from reelmetrics.llm.documents import valid_utf8_text
from reelmetrics.llm.token_counts import TokenCounter
from tests.llm.corpora import read_document_rows
from tests.support import assert_same_rows, get_executed_plan, rows_of

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000▁é€😀a1!",
    "  ",
    "'s",
    "'",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
    min_size=1,
)


def read_vocabulary(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text()


def load_ranks(filename: str) -> dict[bytes, int]:
    lines = map(str.split, read_vocabulary(filename).splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_token_counts_match_huggingface(spark, corpus_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary(recipe.TOKENIZER_FILE))
    expected = []
    for doc_id, text, *_ in read_document_rows(corpus_dir):
        count = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((doc_id, len((text or "").encode()), count, count > 1024))
    result = queries.token_counts(spark, corpus_dir)
    assert_same_rows(result, expected)
    assert "Exchange" not in get_executed_plan(result)


def test_token_counts_match_huggingface_for_arbitrary_text():
    tokenizer_json = read_vocabulary(recipe.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    counter = TokenCounter.of(tokenizer_json)

    @given(TEXTS)
    @settings(max_examples=300, deadline=None, database=None)
    def check_counts(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count(pa.array(texts)).tolist() == expected

    check_counts()


def test_whole_tokens_exclude_entries_unreachable_by_merges():
    config = json.loads(read_vocabulary(recipe.TOKENIZER_FILE))
    config["added_tokens"] = []
    config["model"]["vocab"] = {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}
    config["model"]["merges"] = [["a", "b"], ["b", "c"], ["a", "bc"]]
    counter = TokenCounter.of(json.dumps(config))
    assert counter.whole_tokens == {"a", "b", "c", "ab", "bc"}
    assert counter.count(pa.array(["abc", "bc", ""])).tolist() == [2, 1, 0]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter.of(read_vocabulary("word_bpe_49k.json"))


def test_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir):
    reference = build_encoding(load_ranks(recipe.RANKS_FILE))
    expected = []
    for doc_id, text, *_ in read_document_rows(corpus_dir):
        ids = reference.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256(packed), sha256((text or "").encode()))
        )
    result = queries.bpe_round_trip(spark, corpus_dir)
    assert get_executed_plan(result).count("encode(") == 1
    assert_same_rows(result, expected)


def test_columns_can_be_encoded_and_decoded_separately(spark):
    tokenizer = recipe.load_training_tokenizer(spark)
    # The last value is synthetic, deliberately invalid UTF-8.
    texts = spark.sql("VALUES ('Hello world'), (NULL), (string(X'61FF')) AS t (text)")
    encoded = texts.select(tokenizer.encode(valid_utf8_text()).alias("ids"))
    result = encoded.select("ids", tokenizer.decode("ids").cast("string"))
    assert get_executed_plan(result).count("encode(") == 1
    assert rows_of(result) == [
        ([], ""),
        ([64, 4210], "a\ufffd"),
        ([15496, 995], "Hello world"),
    ]


@pytest.mark.parametrize("name", [recipe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_encoding_matches_tiktoken_for_arbitrary_text(name):
    reference = build_encoding(load_ranks(name))
    model = byte_bpe._Model.of(load_ranks(name))

    def check_round_trip(texts):
        ids = model.encode(pa.array(texts))
        assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
        assert model.decode(ids).to_pylist() == [text.encode() for text in texts]

    settings(max_examples=200, deadline=None, database=None)(
        given(TEXTS)(check_round_trip)
    )()
    code_points = [
        cp for cp in range(0, sys.maxunicode // 4, 17) if not 0xD800 <= cp < 0xE000
    ]
    check_round_trip(
        [" ".join(f"a{chr(cp)}'s 1{chr(cp)}" for cp in code_points), "a" * 20_000]
    )


def test_short_texts_in_batch_are_tokenized_independently():
    texts = [
        "".join(chars) for chars in itertools.product(["", *" \n\xa0'sé1!"], repeat=4)
    ]
    tokenizer_json = read_vocabulary(recipe.TOKENIZER_FILE)
    ranks = load_ranks(recipe.RANKS_FILE)
    expected = list(map(build_encoding(ranks).encode_ordinary, texts))
    assert byte_bpe._Model.of(ranks).encode(pa.array(texts)).to_pylist() == expected
    assert TokenCounter.of(tokenizer_json).count(pa.array(texts)).tolist() == list(
        map(len, expected)
    )


def test_encoding_uses_exact_vocabulary_match_even_if_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    ids = byte_bpe._Model.of(ranks).encode(pa.array(["abc", "abcd"])).to_pylist()
    assert ids == [
        build_encoding(ranks).encode_ordinary(text) for text in ("abc", "abcd")
    ]
    assert ids[0] == [300]


def test_unknown_ids_decode_to_null():
    model = byte_bpe._Model.of(
        {bytes([byte]): byte for byte in range(256)} | {b"abc": 300}
    )
    ids = pa.array(
        [[300, 255], [], None, [299], [-1], [301], [97, None]], pa.list_(pa.int32())
    )
    assert model.decode(ids).to_pylist() == [
        b"abc\xff",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]
