"""A trigram index for searching texts by regular expression (Cox, 2012).

The index is partitioned by document: each shard is one row holding a few megabytes of texts and
their posting lists. Building and searching it therefore need no shuffle, and frequent trigrams
cause no skew. Trigrams are taken from UTF-8 bytes after ASCII lowercasing.
"""

import itertools
import re
from collections.abc import Iterable
from functools import partial, reduce
from re import _constants as syntax
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmetrics.llm import workers
from reelmetrics.llm.documents import doc_id, valid_utf8_text

# Above these limits, enumerating the alternatives costs more than the extra selectivity saves.
_MAX_CHAR_CLASS_SIZE = 8
_MAX_EXACT_STRINGS = 64
# With IGNORECASE and no ASCII flag, these letters also match non-ASCII characters.
_UNICODE_CASE_VARIANTS = {"i": "İı", "k": "\N{KELVIN SIGN}", "s": "ſ"}


class TrigramQuery(NamedTuple):
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    parts: frozenset


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: re.Pattern) -> TrigramQuery:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    parsed = regex_parser.parse(pattern.pattern, pattern.flags)
    return _as_query(_analyze_sequence(parsed, parsed.state.flags))


def build_index(docs: DataFrame) -> DataFrame:
    """Index ``doc_id, text`` rows into a table of shards that can be stored and searched repeatedly."""
    return workers.map_chunks(
        docs.select(doc_id(), valid_utf8_text()),
        _index_shard,
        "doc_ids array<long>, texts array<string>, trigrams binary, starts binary, postings binary",
    )


class Shard:
    """One index row. The posting list of ``trigrams[i]`` is ``postings[starts[i]:starts[i + 1]]``."""

    def __init__(self, index: pa.RecordBatch, row: int):
        self.doc_ids = index["doc_ids"][row].values
        self.texts = index["texts"][row].values
        self.trigrams, self.starts, self.postings = (
            np.frombuffer(index[name][row].as_buffer(), "<u4")
            for name in ("trigrams", "starts", "postings")
        )

    def candidates(self, query: TrigramQuery | bytes) -> np.ndarray:
        """Return the sorted indices of the texts that satisfy ``query``."""
        if isinstance(query, bytes):
            trigram = int.from_bytes(query)
            start, end = np.searchsorted(
                self.trigrams, np.uint32([trigram, trigram + 1])
            )
            return self.postings[self.starts[start] : self.starts[end]]
        if query == MATCH_ALL:
            return np.arange(len(self.texts))
        posting_lists = sorted(map(self.candidates, query.parts), key=len)
        if query.needs_all:
            return reduce(partial(np.intersect1d, assume_unique=True), posting_lists)
        return workers.distinct(np.concatenate(posting_lists))


def _index_shard(documents: pa.RecordBatch) -> list:
    content, offsets = workers.utf8_bytes(pc.ascii_lower(documents["text"]))
    doc_trigrams = [
        _extract_trigrams(content[start:end])
        for start, end in itertools.pairwise(offsets)
    ]
    doc_indices = np.repeat(
        np.arange(len(doc_trigrams), dtype=np.uint64), [len(x) for x in doc_trigrams]
    )
    entries = np.sort(
        np.concatenate(doc_trigrams).astype(np.uint64) << 32 | doc_indices
    )
    starts = workers.run_starts(entries >> 32)
    arrays = entries[starts] >> 32, np.append(starts, len(entries)), entries
    list_columns = [
        pa.ListArray.from_arrays([0, len(doc_trigrams)], column)
        for column in documents.columns
    ]
    return [*list_columns, *([array.astype("<u4").tobytes()] for array in arrays)]


def _extract_trigrams(text: np.ndarray) -> np.ndarray:
    trigrams = np.empty(0, np.uint32)
    for start in range(0, len(text) - 2, workers.MAX_CHUNK_BYTES):
        chunk = text[start : start + workers.MAX_CHUNK_BYTES + 2].astype(np.uint32)
        trigrams = workers.distinct(
            np.append(trigrams, chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:])
        )
    return trigrams


# The result of analyzing a subpattern: the exact set of strings it matches, or a trigram query.
_MatchInfo = set[bytes] | TrigramQuery


def _analyze_sequence(nodes: Iterable[tuple], flags: int) -> _MatchInfo:
    return _concatenate(_analyze_node(opcode, value, flags) for opcode, value in nodes)


def _analyze_node(opcode, value, flags: int) -> _MatchInfo:
    if opcode is syntax.LITERAL:
        return _analyze_char_class([(opcode, value)], flags)
    if opcode is syntax.IN:
        return _analyze_char_class(value, flags)
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.SUBPATTERN:
        _, added_flags, removed_flags, nodes = value
        overridden_flags = re.ASCII if added_flags & re.UNICODE else 0
        return _analyze_sequence(
            nodes, (flags | added_flags) & ~(removed_flags | overridden_flags)
        )
    if opcode is syntax.BRANCH:
        return _merge_alternatives(
            [_analyze_sequence(nodes, flags) for nodes in value[1]]
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, nodes = value
        body_info = _analyze_sequence(nodes, flags)
        if (min_repeats, max_repeats) == (0, 1):
            return _merge_alternatives([body_info, {b""}])
        copies = min(min_repeats, 3)
        return _concatenate([body_info] * copies + [MATCH_ALL] * (max_repeats > copies))
    return MATCH_ALL


def _analyze_char_class(members: list[tuple], flags: int) -> _MatchInfo:
    characters = set()
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            characters.add(chr(value))
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_CHAR_CLASS_SIZE:
            characters.update(map(chr, range(value[0], value[1] + 1)))
        else:
            return MATCH_ALL
    if flags & re.IGNORECASE and not flags & re.ASCII:
        if not all(map(str.isascii, characters)):
            return MATCH_ALL
        characters.update(
            *[_UNICODE_CASE_VARIANTS.get(char.lower(), "") for char in characters]
        )
    exact_strings = {char.encode(errors="surrogatepass").lower() for char in characters}
    return exact_strings if len(exact_strings) <= _MAX_CHAR_CLASS_SIZE else MATCH_ALL


def _concatenate(parts: Iterable[_MatchInfo]) -> _MatchInfo:
    """Expand consecutive parts into exact strings where possible, and AND the resulting segments."""
    required, exact_strings = [], {b""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            required += [_as_query(exact_strings), part]
            exact_strings = {b""}
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {left + right for left in exact_strings for right in part}
    return _all_of([*required, _as_query(exact_strings)]) if required else exact_strings


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return _any_of(map(_as_query, branches))


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(parts: Iterable) -> TrigramQuery:
    return TrigramQuery(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)
