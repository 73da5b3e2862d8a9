"""Upsample and downsample documents to give each source its target share of the corpus, entirely in Spark SQL."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.llm.documents import doc_id, word_count
from likemind.llm.lookups import salted_lookup
from likemind.operators.ordering import running_totals, with_position
from likemind.storage import materialize

BROADCAST_SOURCES = 200_000


@dataclass(frozen=True)
class MixConfig:
    """Configuration for the target source mix.

    ``weights`` is either a mapping from source to weight, where omitted sources get weight 0, or a list assigned
    round-robin to the sources in code point order, NULL last. The total size to allocate is ``budget`` times the
    corpus size, and each source's sampling rate is capped at ``max_repeats``.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = DEFAULT_SEED


def compute_sampling_rates(
    docs: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``(source, n_documents, source_size, weight, target, rate)`` for every ``source``, including NULL.

    Uses water-filling: budget above a source's cap is redistributed to the others by weight, until every source
    is either capped or at a common level of target per unit weight. With sources sorted by the order in which
    they reach their caps, that level is the maximum ratio of remaining budget to remaining weight.
    A source of size 0 has a target and rate of 0.
    """
    by_source = docs.select("source", F.zeroifnull(size).alias("size")).groupBy(
        "source"
    )
    sources = materialize(
        by_source.agg(
            F.count("*").alias("n_documents"), F.sum("size").alias("source_size")
        )
    )
    weighted = materialize(_with_weight(sources, config.weights))
    weight = F.col("weight")
    source_size = F.col("source_size")

    order = [source_size / weight, "source"]
    totals = running_totals(
        weighted.where(weight > 0), order, {"sizes": source_size, "weights": weight}
    )
    budget = config.budget * (sources.agg(F.sum(source_size)).first()[0] or 0)
    remaining = budget - config.max_repeats * (F.col("sizes") - source_size)
    level = (
        totals.agg(
            F.max(remaining / (F.col("weights_total") - F.col("weights") + weight))
        ).first()[0]
        or 0.0
    )

    target = F.least(level * weight, config.max_repeats * source_size.cast("double"))
    return weighted.withColumns(
        {"target": target, "rate": F.zeroifnull(F.try_divide(target, source_size))}
    )


def with_copy_counts(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = DEFAULT_SEED,
    broadcast_sources: int = BROADCAST_SOURCES,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its source's ``rates`` columns and its number of ``copies``.

    ``copies`` is the rate rounded down, plus one with probability equal to its fractional part. Sampling hashes the
    seed and ``doc_id``, so it is deterministic and rows with the same id get the same random value. If there are too
    many sources to broadcast, each is salted in proportion to its row count.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        "source",
        F.xxhash64(F.lit(seed), doc_id()).alias("draw"),
    )
    if rates.count() <= broadcast_sources:
        same_source = F.col("row_source").eqNullSafe(F.col("source"))
        joined = rows.withColumnRenamed("source", "row_source").join(
            F.broadcast(rates), same_source
        )
    else:
        joined = salted_lookup(rows, rates, "source", "n_documents", "draw")
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    rate = F.col("rate")
    copies = F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")
    return joined.select("row", *rates.columns, copies.alias("copies"))


def explode_copies(df: DataFrame) -> DataFrame:
    """Explode :func:`with_copy_counts` output to one row per copy. Unsampled rows appear once with NULL ``is_drawn``."""
    return df.withColumn(
        "is_drawn",
        F.explode_outer(F.array_repeat(F.lit(True), F.col("copies").cast("int"))),
    )


def repeat(df: DataFrame) -> DataFrame:
    """Return only the sampled copies from :func:`with_copy_counts` output, with their original columns."""
    return explode_copies(df).where("is_drawn").select("row.*")


def mix_sources(
    docs: DataFrame, config: MixConfig = MixConfig(), size: Column | None = None
) -> DataFrame:
    """Resample ``docs`` to the target source mix, preserving its columns. Copies keep their ``doc_id``.

    Size is measured in words unless ``size`` provides another measure, such as a column of token counts.
    """
    rates = compute_sampling_rates(docs, word_count() if size is None else size, config)
    return repeat(with_copy_counts(docs, rates, config.seed))


def _with_weight(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    round_robin = F.lit([float(weight) for weight in weights])[
        (F.col("position") % len(weights)).cast("int")
    ]
    return with_position(sources, [F.asc_nulls_last("source")]).select(
        *sources.columns, round_robin.alias("weight")
    )
