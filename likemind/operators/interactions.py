"""Derive implicit ratings from a clickstream ``(user, item, event_type)`` and a catalogue log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.operators.ratings import sparsity

# Weight per event type; a higher weight indicates stronger interest.
EVENT_WEIGHTS = {"VIEW": 1, "LIKE": 2, "BOOKMARK": 3, "FOLLOW": 4, "COMMENT CREATED": 5}
# Multiplier that converts interaction strength to confidence.
CONFIDENCE_PER_STRENGTH = 15.0

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def is_known_event(weights: Mapping[str, float] = EVENT_WEIGHTS) -> Column:
    """Return whether ``event_type`` exactly matches a key in ``weights``. The result is never NULL."""
    return F.coalesce(F.col("event_type").isin(*weights), F.lit(False))


def filter_valid_events(
    events: DataFrame, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Return events with non-null user and item ids and a known event type."""
    return events.where(
        F.col("user").isNotNull()
        & F.col("item").isNotNull()
        & F.col("event_type").isin(*weights)
    )


def event_strengths(
    events: DataFrame,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    *,
    count_repeats: bool = False
) -> DataFrame:
    """Aggregate events by user and item into ``rating`` (the sum of event type weights) and ``n_events``.

    Each event type counts once per pair unless ``count_repeats`` is set. One aggregate per type replaces a
    deduplication step, so this needs a single shuffle with partial aggregation and also supports streaming.
    """
    agg_fn = F.sum if count_repeats else F.max
    weighted_counts = (
        agg_fn((F.col("event_type") == name).cast("int")) * weight
        for name, weight in weights.items()
    )
    return (
        filter_valid_events(events, weights)
        .groupBy("user", "item")
        .agg(sum(weighted_counts).alias("rating"), F.count("*").alias("n_events"))
    )


def rating_strengths(
    ratings: DataFrame, unrated_code: int, unrated_value: int
) -> DataFrame:
    """Sum the distinct ratings per user and item, after replacing ``unrated_code`` with ``unrated_value``."""
    recoded = F.when(F.col("rating") == unrated_code, unrated_value).otherwise(
        F.col("rating")
    )
    return ratings.groupBy("user", "item").agg(
        F.sum_distinct(recoded).cast("int").alias("rating")
    )


def earliest_title() -> Column:
    """Return an aggregate for the first non-null ``title`` by ``event_time``, breaking ties by lowest title."""
    return F.min(F.when(F.col("title").isNotNull(), F.struct("event_time", "title")))[
        "title"
    ]


def matched_type_counts(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` per event type for an inner join of events and catalogue on ``item``.

    Both sides are pre-aggregated and their counts multiplied to avoid materializing the row-level join.
    """
    event_counts = (
        events.where(F.col("event_type").isNotNull())
        .groupBy("item", "event_type")
        .count()
    )
    listing_counts = catalogue.groupBy("item").agg(F.count("*").alias("listings"))
    joined_count = F.sum(F.col("count") * F.col("listings"))
    return (
        event_counts.join(listing_counts, "item")
        .groupBy("event_type")
        .agg(joined_count.alias("n_rows"))
    )


def approximate_profile(events: DataFrame, total_label: str = "ALL") -> DataFrame:
    """Estimate distinct users, items and pairs per event type and in total, in one pass.

    Only fixed-size HyperLogLog sketches are shuffled. The ``total_label`` row merges the per-type sketches.
    """
    sketch_inputs = {
        "n_users": F.col("user"),
        "n_items": F.col("item"),
        "n_pairs": F.xxhash64("user", "item"),
    }
    sketches = events.groupBy("event_type").agg(
        F.count("*").alias("n_events"),
        *(
            F.hll_sketch_agg(column, _HLL_PRECISION).alias(name)
            for name, column in sketch_inputs.items()
        ),
    )
    estimates = sketches.rollup("event_type").agg(
        F.sum("n_events").alias("n_events"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return estimates.fillna({"event_type": total_label}).withColumn(
        "sparsity", F.greatest(sparsity("n_pairs", "n_users", "n_items"), F.lit(0.0))
    )
