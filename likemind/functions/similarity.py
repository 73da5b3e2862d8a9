"""Similarity measures between two users or two items, computed over their co-rated entries."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from likemind.functions.numeric import round_score

# Any aggregate of the two aligned rating columns, such as ``lambda x, y: 1 / (1 + F.max(F.abs(x - y)))``.
AggregateMeasure = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Measure:
    """A similarity defined in terms of sums, which allows partial aggregation in Spark and incremental updates.

    Attributes:
        name: The output column name or label of the measure.
        sums: Named SQL expressions to sum, written in terms of the two ratings ``x`` and ``y``.
        formula: A SQL expression over those sums and ``n_common``; NULL where the similarity is undefined.
        min_common: The minimum overlap for which the formula can be defined.
        disjoint: The similarity assigned to two profiles with no overlap, if any.
        is_signed: Whether values can be negative, and can therefore cancel out when summed.
        is_rounded: Whether values are rounded to nine decimals, which makes ties between neighbours exact.
    """

    name: str
    sums: Mapping[str, str]
    formula: str
    min_common: int = 1
    disjoint: float | None = None
    is_signed: bool = True
    is_rounded: bool = False

    def rounded(self) -> "Measure":
        """Return a copy of this measure that rounds to nine decimals."""
        return replace(self, is_rounded=True)

    def value(self) -> Column:
        """Return the expression that computes the similarity from the aggregated sums."""
        return (
            round_score(F.expr(self.formula))
            if self.is_rounded
            else F.expr(self.formula)
        )


@dataclass(frozen=True)
class RankMeasure:
    """A measure computed on the ratings' ranks within the overlap. Ties get their average rank."""

    name: str
    of_ranks: Measure

    def rounded(self) -> "RankMeasure":
        """Return a copy of this measure that rounds to nine decimals."""
        return replace(self, of_ranks=self.of_ranks.rounded())


@dataclass(frozen=True)
class NamedAggregate:
    """An :data:`AggregateMeasure` with a name and rounding support, like the other measure types."""

    name: str
    aggregate: AggregateMeasure

    def __call__(self, x: Column, y: Column) -> Column:
        return self.aggregate(x, y)

    def rounded(self) -> "NamedAggregate":
        """Return a copy of this measure that rounds to nine decimals."""
        return replace(self, aggregate=lambda x, y: round_score(self.aggregate(x, y)))


AnyMeasure = Measure | RankMeasure | AggregateMeasure

_PRODUCT_SUMS = {"sum_xx": "x * x", "sum_yy": "y * y", "sum_xy": "x * y"}
_SQUARED_DIFF_SUM = {"squared_gap": "(x - y) * (x - y)"}

# Treat either input as constant when its variance is within the rounding error of its sum of squares.
PEARSON = Measure(
    "pearson",
    {"sum_x": "x", "sum_y": "y", **_PRODUCT_SUMS},
    """CASE WHEN n_common * sum_xx - sum_x * sum_x > 4e-15 * n_common * n_common * sum_xx
             AND n_common * sum_yy - sum_y * sum_y > 4e-15 * n_common * n_common * sum_yy
       THEN CASE WHEN n_common = 2 THEN signum(n_common * sum_xy - sum_x * sum_y)
            ELSE greatest(-1D, least(1D, (n_common * sum_xy - sum_x * sum_y)
                 / sqrt((n_common * sum_xx - sum_x * sum_x) * (n_common * sum_yy - sum_y * sum_y)))) END
       END""",
    min_common=2,
)
COSINE = Measure("cosine", _PRODUCT_SUMS, "try_divide(sum_xy, sqrt(sum_xx * sum_yy))")
EUCLID = Measure(
    "euclid", _SQUARED_DIFF_SUM, "1 / (1 + sqrt(squared_gap))", is_signed=False
)
EUCLID_SQUARED = Measure(
    "euclid_squared", _SQUARED_DIFF_SUM, "1 / (1 + squared_gap)", is_signed=False
)
MSD = Measure(
    "msd", _SQUARED_DIFF_SUM, "1 / (1 + squared_gap / n_common)", is_signed=False
)
# An empty overlap has distance 0, so these two variants treat disjoint profiles as identical.
EUCLID_ALL = replace(EUCLID, name="euclid_all", disjoint=1.0)
EUCLID_SQUARED_ALL = replace(EUCLID_SQUARED, name="euclid_squared_all", disjoint=1.0)
SPEARMAN = RankMeasure("spearman", PEARSON)

MEASURES = {
    measure.name: measure
    for measure in (
        PEARSON,
        COSINE,
        EUCLID,
        EUCLID_SQUARED,
        MSD,
        EUCLID_ALL,
        EUCLID_SQUARED_ALL,
        SPEARMAN,
    )
}


def get_measure(measure: str | AnyMeasure) -> AnyMeasure:
    """Look up a built-in measure by name, return a measure object as is, or wrap a function under its own name."""
    if isinstance(measure, Measure | RankMeasure | NamedAggregate):
        return measure
    if callable(measure):
        return NamedAggregate(getattr(measure, "__name__", "custom"), measure)
    if measure not in MEASURES:
        raise ValueError(
            f"unknown similarity measure {measure!r}; choose from {', '.join(MEASURES)}"
        )
    return MEASURES[measure]


def required_sums(measures: Iterable[Measure]) -> dict[str, str]:
    """Return the expressions to sum over an overlap to evaluate ``measures``, including the overlap count."""
    return {"n_common": "1L"} | {
        name: term for measure in measures for name, term in measure.sums.items()
    }


def mean_absolute_closeness(x: Column, y: Column) -> Column:
    """Compute 1 / (1 + mean absolute difference) as an :data:`AggregateMeasure`."""
    return 1 / (1 + F.avg(F.abs(x - y)))


def make_udf_measure(
    function: Callable[[np.ndarray, np.ndarray], float | None],
) -> NamedAggregate:
    """Wrap a Python function of two aligned rating arrays as a measure; None or NaN means undefined similarity.

    The function is called once per pair with the full overlap in memory, so prefer sum- or rank-based measures.
    """

    @F.arrow_udf(DoubleType())
    def score_pairs(xs: pa.Array, ys: pa.Array) -> pa.Array:
        return pa.array(
            [function(np.array(x.values), np.array(y.values)) for x, y in zip(xs, ys)],
            pa.float64(),
        )

    def aggregate(x: Column, y: Column) -> Column:
        overlap = F.sort_array(F.collect_list(F.struct(x.alias("x"), y.alias("y"))))
        return score_pairs(overlap.x, overlap.y)

    return NamedAggregate(getattr(function, "__name__", "custom"), aggregate)
