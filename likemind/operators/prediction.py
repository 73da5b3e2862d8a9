"""Predict ratings for ``(user, item)`` pairs with neighbourhood-based collaborative filtering.

A user-based prediction averages the item's ratings, weighted by each rater's similarity to the target
user. An item-based prediction averages the user's ratings, weighted by similarity to the target item.
An existing rating for the target pair contributes to the similarities but is excluded from the average.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale, clip, weighted_mean
from likemind.functions.similarity import AnyMeasure, Measure, get_measure
from likemind.operators import dense_neighbours
from likemind.operators.neighbourhoods import PAIR_COLUMNS, Neighbourhoods
from likemind.operators.ordering import top_per_group
from likemind.operators.overlaps import (
    HOT_DEGREE,
    MAX_ANCHORS,
    Profiles,
    neighbours,
    opposite_axis,
    tiled_join,
)
from likemind.operators.ratings import global_mean
from likemind.storage import materialize

DEFAULT_NEIGHBOURS = 40

_ROUNDING_TOLERANCE = 1e-12


def predict_grid(
    cells: DataFrame,
    pairs: DataFrame,
    by: str,
    measures: Sequence[AnyMeasure],
    k_values: Sequence[int] | None = None,
    *,
    positive_only: bool = True,
    above: float = 0.0,
    value: str = "rating",
    hot_degree: int = HOT_DEGREE,
    dense: bool = False,
) -> DataFrame:
    """Predict every row of ``pairs`` for each measure and neighbour count, using one self-join.

    Adds ``measure``, ``k``, ``prediction`` and ``n_neighbours``. Without ``k_values``, all neighbours are used
    and ``k`` is 0; otherwise the ``k`` most similar are used, with ties broken by lowest id. The prediction is
    NULL if there are no neighbours or signed weights cancel out. With ``positive_only``, similarities must
    exceed the ``above`` threshold. Set ``dense`` when most profiles overlap to find the same neighbours with
    matrix products where the other settings allow it.
    """
    measures = list(map(get_measure, measures))
    targets = materialize(
        pairs.select(by, opposite_axis(by)).toDF(*PAIR_COLUMNS).dropna().distinct()
    )
    profiles = cells.select(by, opposite_axis(by), "rating", value).toDF(
        *PAIR_COLUMNS, "rating", "value"
    )
    if above or not all(isinstance(measure, Measure) for measure in measures):
        candidates = _enumerate_neighbours(
            Profiles.of(cells, by, value, hot_degree), targets, measures
        )
        weighted = (
            candidates.where(F.col("weight") > above) if positive_only else candidates
        )
        if k_values:
            weighted = top_per_group(
                weighted,
                [*PAIR_COLUMNS, "slot"],
                [F.desc("weight"), "other"],
                max(k_values),
            )
    elif (
        dense
        and k_values
        and positive_only
        and dense_neighbours.supports_dense(profiles, measures)
    ):
        weighted = dense_neighbours.nearest(profiles, targets, measures, max(k_values))
    else:
        knn = Neighbourhoods(
            Profiles.of(cells, by, value, hot_degree, MAX_ANCHORS),
            targets,
            measures,
            positive_only,
        )
        weighted = (
            knn.nearest(max(k_values))
            if k_values
            else knn.everybody().withColumn("rank", F.lit(0))
        )
    exploded_k = F.explode(F.lit(list(k_values or [0])))
    signed = F.lit(
        [
            getattr(measure, "is_signed", True) and not positive_only
            for measure in measures
        ]
    )[F.col("slot")]
    mean = F.when(
        F.sum("n") > 0, weighted_mean(F.col("value"), F.col("weight"), signed)
    )
    means = (
        weighted.withColumn("k", exploded_k)
        .where("rank <= k")
        .groupBy(
            F.col("subject").alias(by),
            F.col("link").alias(opposite_axis(by)),
            "slot",
            "k",
        )
        .agg(mean.alias("prediction"), F.sum("n").alias("n_neighbours"))
    )
    measure_names = F.lit([measure.name for measure in measures])
    return (
        pairs.select("*", F.posexplode(measure_names).alias("slot", "measure"))
        .withColumn("k", exploded_k)
        .join(materialize(means), ["user", "item", "slot", "k"], "left")
        .select(
            *pairs.columns,
            "measure",
            "k",
            "prediction",
            F.zeroifnull("n_neighbours").alias("n_neighbours"),
        )
    )


def predict(
    cells: DataFrame,
    pairs: DataFrame,
    by: str,
    measure: AnyMeasure,
    k: int | None = None,
    **options,
) -> DataFrame:
    """Add ``prediction`` and ``n_neighbours`` by running :func:`predict_grid` with a single measure and ``k``."""
    return predict_grid(
        cells, pairs, by, [measure], None if k is None else [k], **options
    ).drop("measure", "k")


def with_fallback(predictions: DataFrame, cells: DataFrame) -> DataFrame:
    """Fill null predictions with the global mean of ``cells`` and flag them as ``was_impossible``."""
    fallback = F.lit(global_mean(cells)).cast("double")
    return predictions.withColumns(
        {
            "was_impossible": F.col("prediction").isNull(),
            "prediction": F.coalesce("prediction", fallback),
        }
    )


def predict_normalised(
    cells: DataFrame,
    pairs: DataFrame,
    by: str,
    measure: Measure,
    k: int | None,
    scale: Scale,
    **options,
) -> DataFrame:
    """Add ``prediction``, ``n_neighbours`` and ``was_impossible`` for one configuration of :func:`normalised_grid`."""
    k_values = None if k is None else [k]
    return normalised_grid(
        cells, pairs, by, [measure], k_values, scale, **options
    ).drop("measure", "k")


def normalised_grid(
    cells: DataFrame,
    pairs: DataFrame,
    by: str,
    measures: Sequence[Measure],
    k_values: Sequence[int] | None,
    scale: Scale,
    *,
    z_scores: bool = False,
    hot_degree: int = HOT_DEGREE,
) -> DataFrame:
    """Predict from the neighbours' mean-centred ratings to remove user or item bias.

    With ``z_scores``, ratings are also divided by their standard deviation (the global one for constant profiles).
    Without neighbours, the prediction is the subject's mean. It falls back to the global mean, and sets
    ``was_impossible``, only if the user or the item has no ratings.
    """
    moments = [
        F.avg("rating").alias("mean"),
        F.when(
            F.max("rating") - F.min("rating") > _ROUNDING_TOLERANCE,
            F.stddev_pop("rating"),
        ).alias("deviation"),
    ]
    global_stats = cells.agg(*moments).first()
    stddev = (
        F.coalesce("deviation", F.lit(global_stats.deviation or 1.0))
        if z_scores
        else F.lit(1.0)
    )
    subject_stats = materialize(
        cells.groupBy(by).agg(*moments).withColumn("deviation", stddev)
    )
    normalised = materialize(
        cells.join(subject_stats, by).selectExpr(
            "user", "item", "rating", "(rating - mean) / deviation AS offset"
        )
    )
    known_links = materialize(cells.select(opposite_axis(by)).distinct()).withColumn(
        "has_cells", F.lit(True)
    )
    is_cold_start = F.col("mean").isNull() | F.col("has_cells").isNull()
    rescaled = clip(
        F.col("mean") + F.col("deviation") * F.zeroifnull("prediction"), scale
    )
    return (
        predict_grid(
            normalised,
            pairs,
            by,
            measures,
            k_values,
            value="offset",
            hot_degree=hot_degree,
        )
        .join(subject_stats, by, "left")
        .join(known_links, opposite_axis(by), "left")
        .select(
            *pairs.columns,
            "measure",
            "k",
            F.when(is_cold_start, global_stats.mean)
            .otherwise(rescaled)
            .alias("prediction"),
            "n_neighbours",
            is_cold_start.alias("was_impossible"),
        )
    )


def predict_from_item_table(
    cells: DataFrame, item_neighbours: DataFrame, pairs: DataFrame, signed: bool = True
) -> DataFrame:
    """Add an item-based ``prediction`` and ``n_neighbours`` from a stored ``(subject, other, similarity)`` table."""
    targets = pairs.selectExpr("user", "item AS subject").distinct()
    means = (
        tiled_join(
            targets, cells.withColumnRenamed("item", "other"), ["user"], HOT_DEGREE
        )
        .join(item_neighbours, ["subject", "other"])
        .groupBy("user", F.col("subject").alias("item"))
        .agg(
            weighted_mean(F.col("rating"), F.col("similarity"), signed).alias(
                "prediction"
            ),
            F.count("*").alias("n"),
        )
    )
    predictions = pairs.join(means, ["user", "item"], "left")
    return predictions.select(
        *pairs.columns, "prediction", F.zeroifnull("n").alias("n_neighbours")
    )


def _enumerate_neighbours(
    profiles: Profiles, targets: DataFrame, measures: Sequence[AnyMeasure]
) -> DataFrame:
    """List every neighbour of each target pair for any measure type, computing similarities only for candidates."""
    if any(getattr(measure, "disjoint", None) for measure in measures):
        raise ValueError(
            "a measure that rates disjoint profiles goes only with others that are stated as sums"
        )
    neighbour_values = profiles.cells.selectExpr("subject AS other", "link", "value")
    candidates = materialize(
        tiled_join(targets, neighbour_values, ["link"], profiles.hot_degree)
    )
    similarity_dfs = (
        neighbours(
            profiles, measure, targets.select("subject"), among=candidates
        ).withColumn("slot", F.lit(slot))
        for slot, measure in enumerate(measures)
    )
    weighted = candidates.join(
        materialize(reduce(DataFrame.union, similarity_dfs)), ["subject", "other"]
    )
    return weighted.selectExpr(
        *PAIR_COLUMNS,
        "other",
        "slot",
        "similarity AS weight",
        "value",
        "1 AS n",
        "0 AS rank",
    )
