"""Scan texts for credentials, using a trigram index to select the candidates for each rule."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from reelmetrics.llm import workers
from reelmetrics.llm.trigrams import Shard, build_index, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost non-overlapping matches of ``pattern``.

    A match whose capture ``group`` is shorter than ``least_length`` is discarded, but still
    consumes the matched text.
    """

    kind: str
    pattern: str
    least_length: int = 1
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each full match."""
        for match in re.finditer(self.pattern, text):
            if match.end(self.group) - match.start(self.group) >= self.least_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Additional credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("bearer", r"Bearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)


def find_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Index ``docs_df`` and run :func:`search_index` in a single pass."""
    return search_index(build_index(docs_df), rules)


def search_index(index_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return ``doc_id, secrets`` for every indexed row, including duplicates.

    ``secrets`` is an array of ``kind, start, end``, sorted by start and then by rule order. Offsets
    are in code points, zero-based and end-exclusive. Spans from different rules may overlap. Null
    and empty texts produce an empty array.
    """
    queries = [build_trigram_query(re.compile(rule.pattern)) for rule in rules]

    def scan_shard(shard: Shard) -> list[list[tuple]]:
        secrets_by_doc = [[] for _ in range(len(shard.texts))]
        for rule, query in zip(rules, queries):
            for position in shard.candidates(query).tolist():
                spans = rule.spans(shard.texts[position].as_py())
                secrets_by_doc[position] += [
                    (rule.kind, start, end) for start, end in spans
                ]
        return [
            sorted(secrets, key=lambda secret: secret[1]) for secrets in secrets_by_doc
        ]

    def scan_batch(batch: pa.RecordBatch) -> list:
        shards = [Shard(batch, row) for row in range(batch.num_rows)]
        doc_ids = pa.concat_arrays([shard.doc_ids for shard in shards])
        return [doc_ids, [secrets for shard in shards for secrets in scan_shard(shard)]]

    schema = "doc_id long, secrets array<struct<kind: string, start: long, end: long>>"
    return workers.map_chunks(index_df, scan_batch, schema)
