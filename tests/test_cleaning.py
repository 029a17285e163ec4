"""Tests for each cleaning rule. The malformed values are synthetic."""

from pyspark.sql.functions import col

from reelmetrics.functions.parsing import parse_int_lenient
from reelmetrics.operators import cleaning
from reelmetrics.sources.delivery import read_split_delivery
from tests.support import assert_same_rows, rows_of, table


def test_id_parsing_strips_padding_truncates_decimals_and_nulls_invalid_values(spark):
    expected = {
        "12": 12,
        " 12\t": 12,
        "\x0b+012\f": 12,
        "12.": 12,
        "12.99999999999999999999999": 12,
        "-12.9": -12,
        "0" * 50 + "7": 7,
        ".5": 0,
        " -.5": 0,
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
    }
    invalid = [
        "2147483648",
        "9" * 60,
        "1e2",
        "1.2.3",
        ".",
        "+",
        "+-1",
        "1 2",
        "１２",
        "12 ",
        "\t",
    ]
    expected |= dict.fromkeys(invalid)
    raw = table(spark, "ratings_raw", [(text,) for text in expected])
    assert (
        dict(rows_of(raw.select("user_id", parse_int_lenient("user_id").alias("id"))))
        == expected
    )


def test_keeps_only_plain_decimal_ratings_in_range(spark):
    valid = {"0": 0.0, ".5": 0.5, "03.5": 3.5, "5.": 5.0, "5.0000001": 5.0}
    invalid = [
        None,
        "",
        " 4.0",
        "4.0 ",
        "4e0",
        "+3",
        "-1",
        "NaN",
        "1.2.3",
        ".",
        "5.01",
        "9" * 45,
    ]
    raw = table(
        spark, "ratings_raw", [("1", "2", text) for text in [*valid, *invalid, "4\x85"]]
    )
    assert_same_rows(
        cleaning.clean_ratings(raw), [(1, 2, value) for value in valid.values()]
    )


def test_drops_rows_with_blank_ids_but_keeps_unparseable_ids_as_null(spark):
    raw = table(
        spark,
        "ratings_raw",
        [(user, "2", "3") for user in [None, "", "  ", "\t", "u7"]],
    )
    cleaned = cleaning.clean_ratings(raw)
    assert cleaned.dtypes == [
        ("user_id", "int"),
        ("movie_id", "int"),
        ("rating", "float"),
    ]
    assert rows_of(cleaned) == [(None, 2, 3.0)] * 2


def test_tags_are_trimmed_before_special_characters_are_removed(spark):
    expected = {
        None: "unknown",
        "  ": "unknown",
        "\t": "\t",
        " Top 10! ": "Top 10",
        "? ?": " ",
    }
    expected |= {"!!!": "", "喜剧": ""}
    raw = table(spark, "tags_raw", [("1", "2", tag) for tag in expected])
    assert_same_rows(
        cleaning.clean_tags(raw), [(1, 2, tag) for tag in expected.values()]
    )


def test_genres_are_sanitized_without_trimming_and_titles_are_unchanged(spark):
    expected = {
        None: "Unknown",
        " ": "Unknown",
        " Sci-Fi|Children's": " SciFi|Childrens",
        "19": "",
    }
    rows = [("1", " Né, 2 ", genres) for genres in expected] + [
        ("2", " ", "War"),
        ("", "T", "War"),
    ]
    cleaned = cleaning.clean_movies(table(spark, "movies_raw", rows))
    assert_same_rows(cleaned, [(1, " Né, 2 ", genres) for genres in expected.values()])


def test_header_row_is_kept_when_no_rule_rejects_it(spark):
    header = table(spark, "movies_raw", [("movieId", "title", "genres")])
    assert rows_of(cleaning.clean_movies(header)) == [(None, "title", "genres")]


def test_rejection_reason_is_first_failed_rule(spark):
    reasons = {
        (None, None, None): "missing_user_id",
        ("1", " ", "x"): "missing_movie_id",
        ("1", "2", ""): "missing_rating",
        ("1", "2", "-1"): "malformed_rating",
        ("1", "2", "9" * 45): "rating_out_of_range",
    }
    raw = table(spark, "ratings_raw", [*reasons, ("junk", "2", "3")])
    assert_same_rows(
        cleaning.rejected_rows({"ratings": raw}),
        [("ratings", *row, reason) for row, reason in reasons.items()],
    )


def test_cleaned_and_rejected_counts_sum_to_raw_count(spark, odd_dir):
    delivery = read_split_delivery(spark, odd_dir)
    rejected = cleaning.rejected_rows(delivery)
    for name, raw in delivery.items():
        cleaned = getattr(cleaning, f"clean_{name}")(raw)
        assert (
            cleaned.count() + rejected.filter(col("table_name") == name).count()
            == raw.count()
        )
