"""Skew-resistant ranks, positions and running totals that avoid processing a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likemind.session import parallelism
from likemind.storage import materialize

Order = Sequence[str | Column]


def top_per_group(df: DataFrame, by: Sequence[str], order: Order, n: int) -> DataFrame:
    """Keep the first ``n`` rows of each group and add a 1-based ``rank``.

    Spark limits each group to ``n`` rows before the shuffle, so skewed groups are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def mark_best(settings: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Flag the top-ranked rows, including ties, as ``is_best`` in a table with one row per setting."""
    return settings.withColumn(
        "is_best", F.rank().over(Window.partitionBy(*by).orderBy(*order)) == 1
    )


def running_totals(
    df: DataFrame, order: Order, amounts: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add each amount's running sum as ``<name>`` and its group total as ``<name>_total``.

    Rows are range-partitioned into partitions of roughly equal size. Each partition is summed independently
    and offset by the totals of the preceding ones. Range boundaries are sampled, so the partitions are
    materialized before use to keep them consistent across task retries.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumns(
            {
                "_group": F.struct(*by) if by else F.lit(0),
                "_range": F.spark_partition_id(),
            }
        )
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_range",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(
                    f"_before_{name}"
                )
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.repartitionById(parallelism(df.sparkSession), "_range")
        .withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(offsets, ["_group", "_range"])
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in amounts})
        .drop("_group", "_range", *(f"_before_{name}" for name in amounts))
    )


def with_position(df: DataFrame, order: Order, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's 0-based ``position`` in its group, and the ``group_size``."""
    counted = running_totals(df, order, {"position": F.lit(1)}, by)
    return counted.withColumn("position", F.col("position") - 1).withColumnRenamed(
        "position_total", "group_size"
    )


def index_ids(df: DataFrame, column: str) -> DataFrame:
    """Index a column's distinct values from 0 in ascending order, returning ``(<column>, <column>_index)``."""
    indexed = with_position(df.select(column).distinct(), [column])
    return indexed.select(column, F.col("position").alias(f"{column}_index"))
