"""Allow or block URLs by host and path rules, without joining pages to rules.

A rule is a key such as ``example.com/en/``. Each URL has only a few candidate keys, formed from a
host suffix and a path prefix. The rules are stored in a Bloom filter cascade whose universe is the
candidate keys of all pages, so lookups of those keys have no false positives.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    ifnull,
    instr,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from reelmetrics.llm.bloom import BloomCascade
from reelmetrics.llm.documents import ascii_lower

# In order of precedence, for rules that appear with both verdicts.
VERDICTS = ("block", "allow")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_RULE_SHAPES = 10_000


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``verdict, host, path`` rules for :func:`filter_urls`."""
    schema = "verdict string, host string, path string"
    return spark.createDataFrame(list(rules), schema).coalesce(1)


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every ``page_id, url`` row of ``pages``.

    The host follows the first ``://`` and is ASCII-lowercased; the path follows the host, up to any
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has columns ``verdict, host, path``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. A rule's path must be empty, null or start with ``/``.
    The longest matching rule wins, with ties going to the longer host, then to ``block``. Unmatched
    URLs get a null rule and the ``default`` verdict. A rule with a missing host, an unknown verdict
    or a misplaced ``/`` raises ``ValueError``.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    parsed = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    rules = rules.select(
        "verdict",
        ascii_lower(col("host")).alias("host"),
        ifnull("path", lit("")).alias("path"),
    )
    candidate_keys = _candidate_rule_keys(_collect_rule_shapes(rules))
    rule_keys = rules.select(concat("verdict", lit(" "), "host", "path").alias("key"))
    cascade = BloomCascade.build(
        rule_keys, parsed.select(explode(candidate_keys).alias("key"))
    )

    classified = parsed.withColumn(
        "key", cascade.first_listed(pages.sparkSession, candidate_keys)
    )
    return classified.select(
        *parsed.columns,
        substr("key", instr("key", " ") + 1).alias("rule"),
        coalesce(substring_index("key", " ", 1), lit(default)).alias("verdict"),
    )


def _collect_rule_shapes(rules: DataFrame) -> list[list[int]]:
    """Validate the rules and collect their distinct shapes: ``[host label count, path length]``.

    The shapes limit which candidate keys are generated for each URL.
    """
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & col("host").rlike(r"\A[^/]+\z")
        & col("path").rlike(r"\A(/|\z)")
    )
    shapes = rules.select(
        is_valid, size(split("host", r"\.")), length("path")
    ).distinct()
    shapes = shapes.take(_MAX_RULE_SHAPES + 1)
    if not all(valid for valid, _, _ in shapes):
        raise ValueError(
            "A rule needs a verdict, a host without '/', and no path or one from '/'."
        )
    if len(shapes) > _MAX_RULE_SHAPES:
        raise ValueError(f"The rules come in more than {_MAX_RULE_SHAPES} shapes.")
    return [[label_count, path_length] for _, label_count, path_length in shapes]


def _candidate_rule_keys(shapes: list[list[int]]) -> Column:
    """Build an array of a URL's candidate rule keys for the given shapes, in precedence order."""

    def build_candidate(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        rule = concat(host, left("path", shape[1]))
        return struct(-length(rule), -length(host), rule.alias("rule"))

    def prefix_with_verdicts(rule: Column) -> Column:
        return array(*(concat(lit(f"{verdict} "), rule) for verdict in VERDICTS))

    ranked = array_sort(
        transform(lit(shapes).cast("array<array<int>>"), build_candidate)
    )
    return flatten(transform(array_distinct(ranked["rule"]), prefix_with_verdicts))
