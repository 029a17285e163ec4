"""Sample a corpus to match target token proportions by source, language and topic jointly.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), rescales the token weight of
each cell (an observed combination of dimension values) to one marginal at a time until convergence.
A cell's weight divided by its token count is the sampling probability of its documents. Implemented
entirely with DataFrame functions.
"""

import logging
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from reelmetrics.llm.documents import (
    doc_id,
    materialize_and_clean_shuffles,
    valid_utf8_text,
)
from reelmetrics.operators.relational import total
from reelmetrics.operators.skew import Spread
from reelmetrics.sources.scratch import (
    materialize_with_metrics,
    release,
    materialized_row_count,
)

logger = logging.getLogger(__name__)

# Keywords for a corpus without topic labels. The first topic with a matching keyword is assigned.
TOPIC_KEYWORDS = {
    "legal": ("License", "licensed", "Copyright", "rights reserved"),
    "technical": ("password", "api_key", "token", "://"),
    "contact": ("@",),
}
OTHER_TOPIC = "general"

_CELLS_PER_TASK = 500_000
# Maximum number of cells to broadcast. Each row holds two 8-byte values.
_MOST_BROADCAST_CELLS = 500_000
# Cap the rate: with an unreachable target it would keep growing after the cell is fully sampled.
_HIGHEST_RATE = 1e6


@dataclass(frozen=True)
class MixtureTarget:
    """Target token proportions for one dimension.

    A value's share is proportional to ``weight * tokens ** exponent``. An exponent of 1 preserves
    the natural distribution, and 0 uses only the weights. Values missing from ``weights``, including
    null, get the weight ``other``. Weights for values absent from the corpus are ignored.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 0.0
    other: float = 1.0

    def __post_init__(self):
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError("A weight cannot be negative.")

    def weigh(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalized target share for a dimension value."""
        weight_cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        weight = coalesce(*weight_cases, lit(float(self.other)))
        return when(tokens > 0, weight * F.pow(tokens, self.exponent)).otherwise(0.0)


def keyword_topic(
    text: Column, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or :data:`OTHER_TOPIC` if none match."""
    cases = [
        when(reduce(operator.or_, map(text.contains, words)), topic)
        for topic, words in keywords.items()
    ]
    return coalesce(*cases, lit(OTHER_TOPIC))


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, as a tokenizer-independent token estimate."""
    return regexp_count(text, lit(r"\S+"))


@dataclass(frozen=True)
class Mixture:
    """Per-dimension targets for sampling approximately ``fraction`` of all tokens.

    Each dimension is read from the column of that name, unless ``derived`` provides an expression.
    Null is treated as a regular dimension value. ``tokens`` defaults to the word count; null and
    negative counts are treated as 0.

    Sampling is without replacement, so a value with too few tokens is fully included and falls
    short of its target. Later targets take precedence when targets conflict. A document with no
    tokens gets its cell's probability, which is 0 if any of its dimension values has no tokens at
    all. Draws depend only on ``seed``, id and text, so duplicate rows are kept or dropped together.
    """

    targets: Mapping[str, MixtureTarget]
    fraction: float = 0.5
    derived: Mapping[str, Column] = field(default_factory=dict)
    tokens: Column | None = None
    seed: int = 0
    tolerance: float = 1e-4
    most_sweeps: int = 50

    def __post_init__(self):
        if not self.targets or not 0 < self.fraction <= 1:
            raise ValueError(
                "A mixture needs a target, and a fraction above 0 and up to 1."
            )

    def calibrate(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, the dimensions and ``n_tokens, probability, sampled`` for each row."""
        features_df = materialize_and_clean_shuffles(self._describe(docs_df, doc_id()))
        scored_df = self._with_probability(features_df, features_df)
        is_sampled = (col("draw") < col("probability")).alias("sampled")
        return scored_df.select(
            "doc_id", "values.*", "n_tokens", "probability", is_sampled
        )

    def sample(self, docs_df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`calibrate` marks as sampled, with all input columns."""
        features_df = materialize_and_clean_shuffles(
            self._describe(docs_df).drop("draw")
        )
        annotated_df = self._describe(docs_df, struct("*").alias("document"))
        scored_df = self._with_probability(annotated_df, features_df)
        return scored_df.filter("draw < probability").select("document.*")

    def _describe(self, docs_df: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Compute dimension ``values``, their ``cell`` hash, ``n_tokens`` and a uniform ``draw``."""
        dimensions = {name: self.derived.get(name, col(name)) for name in self.targets}
        values = struct(
            *(
                dimension.cast("string").alias(name)
                for name, dimension in dimensions.items()
            )
        )
        tokens = word_count(valid_utf8_text()) if self.tokens is None else self.tokens
        row_hash = xxhash64(lit(self.seed), doc_id(), valid_utf8_text())
        draw = shiftrightunsigned(row_hash, 11) / 2**53
        return docs_df.select(
            *passthrough_cols,
            values.alias("values"),
            greatest(tokens.cast("long"), lit(0)).alias("n_tokens"),
            draw.alias("draw"),
        ).withColumn("cell", xxhash64(to_json("values")))

    def _with_probability(self, df: DataFrame, features_df: DataFrame) -> DataFrame:
        cells_df = self._rake(features_df)
        probabilities_df = cells_df.select(
            "cell", _sampling_probability().alias("probability")
        )
        if materialized_row_count(cells_df) <= _MOST_BROADCAST_CELLS:
            return df.join(broadcast(probabilities_df), "cell")
        return Spread.of(features_df, "cell").join(df, probabilities_df)

    def _rake(self, features_df: DataFrame) -> DataFrame:
        """Fit each cell's sampling ``rate``, the product of one scale factor per dimension."""
        axes = {f"axis_{index}": name for index, name in enumerate(self.targets)}
        value_cols = [
            col("values")[name].alias(f"value_{axis}") for axis, name in axes.items()
        ]
        counts_df, metrics = materialize_with_metrics(
            features_df.groupBy("cell", *value_cols)
            .agg(F.sum("n_tokens").alias("tokens"))
            .withColumns({axis: xxhash64(f"value_{axis}") for axis in axes}),
            tokens=F.sum("tokens"),
        )
        budget = self.fraction * (metrics["tokens"] or 0)
        num_partitions = max(
            1, math.ceil(materialized_row_count(counts_df) / _CELLS_PER_TASK)
        )
        spreads = {axis: Spread.of(counts_df, axis) for axis in axes}

        cells_df = counts_df.coalesce(num_partitions).select("cell", "tokens", *axes)
        for axis, name in axes.items():
            targets_df = _allocate_token_budget(
                counts_df.coalesce(num_partitions), axis, self.targets[name], budget
            )
            cells_df = spreads[axis].join(cells_df, targets_df)
        cells_df = materialize_and_clean_shuffles(
            cells_df.withColumn("rate", lit(float(self.fraction)))
        )

        for _ in range(self.most_sweeps):
            fitted_df = cells_df.coalesce(num_partitions).withColumn(
                "before", _sampling_probability()
            )
            for axis in axes:
                fitted_df = _fit_marginal(fitted_df, axis, spreads[axis])
            token_delta = F.sum(
                F.abs(_sampling_probability() - col("before")) * col("tokens")
            )
            fitted_df, metrics = materialize_with_metrics(fitted_df, moved=token_delta)
            release(cells_df)
            cells_df = fitted_df
            if (metrics["moved"] or 0) <= self.tolerance * budget:
                break
        else:
            logger.warning(
                "The mixture's weights still moved after %d sweeps.", self.most_sweeps
            )
        release(counts_df)
        return cells_df


def _sampling_probability() -> Column:
    return least("rate", lit(1.0))


def _allocate_token_budget(
    cells_df: DataFrame, axis: str, target: MixtureTarget, budget: float
) -> DataFrame:
    """Allocate the token budget across the values of one dimension."""
    weight = target.weigh(col(f"value_{axis}"), F.sum("tokens")).alias("weight")
    weights_df = cells_df.groupBy(axis, f"value_{axis}").agg(weight)
    share = coalesce(try_divide("weight", total(weights_df, F.sum("weight"))), lit(0.0))
    return weights_df.select(axis, (share * budget).alias(f"wanted_{axis}"))


def _fit_marginal(cells_df: DataFrame, axis: str, spread: Spread) -> DataFrame:
    """Scale each cell's rate by the ratio of target to expected tokens for its dimension value."""
    marginals_df = cells_df.groupBy(axis).agg(
        F.sum(_sampling_probability() * col("tokens")).alias("expected")
    )
    factor = coalesce(try_divide(f"wanted_{axis}", "expected"), lit(0.0))
    rate = least(col("rate") * factor, lit(_HIGHEST_RATE))
    return spread.join(cells_df, marginals_df).withColumn("rate", rate).drop("expected")
