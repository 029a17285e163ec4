"""Small synthetic corpora and brute-force reference implementations for testing the operators."""

import itertools
import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' own columns or require quoting.
CONFLICTING_COLUMNS = (
    "row row_key kept block size content word bits cell draw probability document prediction "
    "n_tokens token_ids topic values score count one_stays _slice a.b"
).split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def odd_rows() -> list[tuple]:
    """Return edge cases: nulls in every column, empty and long texts, ties, duplicate rows/IDs."""
    long_text = random_text(1, 60_000)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "one",
        "ONE",
        "one ",
        "Éa b\u00a0c\x1cd \x00 e",
        "éa b\u00a0c\x1cd \x00 e",
        "123 456 !!!",
        "日本語のテキスト 😀 I'm  here\n\n\nwe'll <|endoftext|> go",
        long_text,
        long_text + " end",
        long_text[:-1] + "x",
        "la " * 500,
    ]
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    rows += [(20, random_text(2, 80), "en", "web", 1)] * 3
    rows += [
        (21, random_text(3, 80), None, "web", 1),
        (21, random_text(4, 80), "en", None, 1),
    ]
    rows += [
        (None, random_text(3, 80), "en", "web", 1),
        (None, random_text(5, 80), "fr", "books", 1),
    ]
    return (
        rows + [(None,) * 5] * 2 + [(-7, random_text(4, 80).upper(), "en", "web", -1)]
    )


def write(data_dir: Path, name: str, table: pa.Table, num_files: int = 3) -> str:
    """Append the conflicting columns and write the rows round-robin across Parquet files."""
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(
            column, pa.array(["extra"] * len(table), pa.string())
        )
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True)
    for part in range(num_files):
        row_indices = pa.array(range(part, len(table), num_files), pa.int64())
        pq.write_table(table.take(row_indices), table_dir / f"part-{part}.parquet")
    return str(data_dir)


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    return write(data_dir, "documents", pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))


def create_documents_df(spark, data_dir: Path, rows: list[tuple]) -> DataFrame:
    return spark.read.parquet(f"{write_documents(data_dir, rows)}/documents.parquet")


def read_document_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=DOCUMENTS_SCHEMA.names
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sql(data_dir: str, name: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(query).to_arrow_table()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def similar_pairs(sets: list[set], threshold: Fraction) -> dict[tuple[int, int], float]:
    """Compare all pairs and return the Jaccard similarity of index pairs meeting ``threshold``."""
    similarities = {}
    for (i, left), (j, right) in itertools.combinations(enumerate(sets), 2):
        overlap = (
            len(left & right) if 0 < len(left) < 3 * len(right) < 9 * len(left) else 0
        )
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            similarities[i, j] = overlap / len(left | right)
    return similarities


def jaccard_components(
    rows: list[tuple], width: int = 5, threshold=Fraction(4, 5)
) -> list[tuple]:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for each row."""
    shingle_sets = [shingle_set(row[1], width) for row in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in similar_pairs(shingle_sets, threshold):
        if components[i] is not components[j]:
            components[i] |= components[j]
            for member in components[j]:
                components[member] = components[i]
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(s), component_id, len(c))
        for row, s, component_id, c in zip(
            rows, shingle_sets, component_ids, components
        )
    ]


def duplicate_word_positions(rows: list[tuple], width: int) -> list[set[int]]:
    """Return each row's word positions covered by an n-gram that is repeated in the corpus."""
    word_lists = [split_words(row[1]) for row in rows]
    ngrams_by_row = [
        [" ".join(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in word_lists
    ]
    counts = Counter(itertools.chain.from_iterable(ngrams_by_row))
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_by_row
    ]
