import numpy as np
import pyarrow as pa
import pytest

from reelmetrics.llm import queries
from reelmetrics.llm.bloom import BloomCascade
from reelmetrics.llm.url_filters import filter_urls, create_rule_table
from tests.llm import corpora
from tests.support import assert_same_rows, get_executed_plan, rows_of

EXPECTED_URL_RESULTS = {
    "http://WWW.Example.COM/en/a?b#c": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "http://net/fr/\n": ("net", "/fr/\n", "net/fr/", "block"),
    "http://É.net?/es/": ("É.net", "", None, "allow"),
    "x://a.net/es/http://b.com/": ("a.net", "/es/http://b.com/", "net/es/", "block"),
    "://" + "a." * 5000 + "net/es/": ("a." * 5000 + "net", "/es/", "net/es/", "block"),
    "a.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def write_pages(data_dir, ids: list, urls: list) -> str:
    pages = pa.table(
        {"page_id": pa.array(ids, pa.int64()), "url": pa.array(urls, pa.string())}
    )
    for name in ("host", "path", "key", "rule"):
        pages = pages.append_column(name, pages["url"])
    return corpora.write(data_dir, "pages", pages)


def test_url_verdicts_match_reference_sql_without_join(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    assert_same_rows(result, corpora.sql(medium_dir, "pages", queries.URL_VERDICTS_SQL))
    assert "Join" not in get_executed_plan(result) and "html" not in get_executed_plan(
        result
    )


@pytest.mark.parametrize(
    "urls", [[*EXPECTED_URL_RESULTS, *EXPECTED_URL_RESULTS], []], ids=["odd", "empty"]
)
def test_handles_edge_case_urls_null_ids_and_duplicate_rows(spark, tmp_path, urls):
    ids = [i % len(EXPECTED_URL_RESULTS) or None for i in range(len(urls))]
    result = queries.url_verdicts(spark, write_pages(tmp_path, ids, urls))
    assert_same_rows(
        result,
        [(page_id, *EXPECTED_URL_RESULTS[url]) for page_id, url in zip(ids, urls)],
    )


def test_handles_rule_ties_default_verdicts_and_invalid_rules(spark, tmp_path):
    urls = ["http://a.org/bc", "http://x.io", "http://other.de/"]
    pages = spark.read.parquet(
        f"{write_pages(tmp_path, [0, 1, 2], urls)}/pages.parquet"
    )
    rules = [("block", "org", "/bc"), ("allow", "A.org", "/")]
    rules += [("allow", "io", ""), ("block", "io", None)]
    result = filter_urls(pages, create_rule_table(spark, rules), default="block").drop(
        "host", "path"
    )
    assert rows_of(result) == [
        (0, "a.org/", "allow"),
        (1, "io", "block"),
        (2, None, "block"),
    ]
    assert (
        rows_of(filter_urls(pages, create_rule_table(spark, [])).select("rule"))
        == [(None,)] * 3
    )
    with pytest.raises(ValueError, match="A rule needs"):
        filter_urls(pages, create_rule_table(spark, [("block", None, "/")]))


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(200_000).selectExpr(
        "id", "concat('key', id % 100000) AS key"
    )
    cascade = BloomCascade.build(universe.filter("id % 10 = 0"), universe)
    keys = np.array([f"key{i}" for i in range(100_000)], object)
    expected = np.arange(len(keys)) % 10 == 0
    assert (BloomCascade(cascade.levels[:1]).contains(keys) != expected).sum() > 100
    assert (cascade.contains(keys) == expected).all()
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 1.5 * expected.sum()
    with pytest.raises(ValueError, match="more than 100 bytes"):
        BloomCascade.build(universe, universe, most_bytes=100)
