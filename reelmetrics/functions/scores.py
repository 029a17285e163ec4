"""Rating calculations: percentages, means, score bands and consistency labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, rint, try_divide, when

# Rating scale bounds, and inclusive mean rating thresholds for high- and low-scoring movies.
MIN_RATING = 0
MAX_RATING = 5
HIGH_SCORE = 4.0
LOW_SCORE = 2.0

# Exclusive upper bounds on the gap between two mean ratings for high and fair user consistency.
HIGH_CONSISTENCY_GAP = 0.5
FAIR_CONSISTENCY_GAP = 1.0


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return F.round(try_divide(part, total) * 100, 2)


def to_hundredths(column: str) -> Column:
    """Convert a two-decimal value to integer hundredths so sums do not depend on row order."""
    return rint(col(column) * 100).cast("long")


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Compute the exact mean from a ``total`` in hundredths, rounded half up to two decimals."""
    return call_function("div", total * 2 + count, count * 2) / 100


def score_band(mean_column: str) -> Column:
    """Classify a mean rating as ``high`` or ``low``, or return null between the thresholds."""
    return when(col(mean_column) >= HIGH_SCORE, "high").when(
        col(mean_column) <= LOW_SCORE, "low"
    )


def consistency_label(abs_diff: Column) -> Column:
    """Label consistency ``high``, ``fair`` or ``low`` from the absolute difference of two means."""
    return (
        when(abs_diff < HIGH_CONSISTENCY_GAP, "high")
        .when(abs_diff < FAIR_CONSISTENCY_GAP, "fair")
        .otherwise("low")
    )
