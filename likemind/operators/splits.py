"""Random samples, train/test splits and cross-validation folds with exact sizes.

Rows are ordered by a seeded hash of a unique key, so results are deterministic for a given seed
and dataset, regardless of the cluster or file layout.
"""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED, shuffle_key
from likemind.operators.ordering import with_position
from likemind.session import run_concurrently, parallelism, spread
from likemind.storage import materialize

# An int is a row count; a float is a fraction of the rows, rounded up.
TestSize = int | float

MAX_STRATA = 100
_COPIES_PER_RUN = 65_536


def mark_test_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    test_size: TestSize,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Add an ``is_test`` column that flags the ``test_size`` rows with the lowest hashes in each stratum.

    Avoids a full sort or shuffle. A histogram of hash prefixes identifies the prefix containing the last
    test row. Only rows with that prefix are ranked, which gives the hash cutoff for the whole stratum.
    """
    if test_size < 0 or isinstance(test_size, float) and test_size > 1:
        raise ValueError(
            f"a test size is a row count or a share between 0 and 1, not {test_size}"
        )
    digits = min(4, 1 + math.ceil(math.log(parallelism(df.sparkSession), 16)))
    hashed_df = materialize(
        df.withColumn("_hash", shuffle_key(seed, *key_cols))
    ).withColumns(
        {
            "_stratum": F.to_json(F.struct(*strata)) if strata else F.lit(""),
            "_prefix": F.substring("_hash", 1, digits),
        }
    )
    histogram = _count_hash_prefixes(hashed_df, MAX_STRATA * 16**digits)
    cutoff_ranks = {}
    for stratum, prefix_counts in histogram.items():
        remaining = _test_row_count(test_size, sum(count for _, count in prefix_counts))
        for prefix, count in prefix_counts:
            if 0 < remaining <= count:
                cutoff_ranks[stratum + prefix] = remaining
            remaining -= count
    cutoffs_df = (
        hashed_df.withColumn(
            "_place", _map_lookup(cutoff_ranks, F.concat("_stratum", "_prefix"))
        )
        .where("_place IS NOT NULL")
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy("_stratum", "_prefix").orderBy("_hash")
            ),
        )
        .where("_rank = _place")
    )
    cutoff = _map_lookup(
        dict(cutoffs_df.select("_stratum", "_hash").collect()), F.col("_stratum")
    )
    return hashed_df.select(
        *df.columns, F.coalesce(F.col("_hash") <= cutoff, F.lit(False)).alias("is_test")
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into ``(train, test)`` on its ``is_test`` column."""
    return df.where(~F.col("is_test")).drop("is_test"), df.where("is_test").drop(
        "is_test"
    )


def split_name() -> Column:
    """Return a column that maps ``is_test`` to the label ``test`` or ``train``."""
    return F.when(F.col("is_test"), "test").otherwise("train").alias("split_name")


def assign_folds(
    df: DataFrame,
    key_cols: Sequence[str],
    n_folds: int,
    seed: int = DEFAULT_SEED,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Assign ``fold`` round-robin in hash order, so fold sizes within a stratum differ by at most one."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {n_folds}")
    ranked_df = with_position(
        df.withColumn("_hash", shuffle_key(seed, *key_cols)), ["_hash"], strata
    )
    return ranked_df.select(
        *df.columns, (F.col("position") % n_folds).cast("int").alias("fold")
    )


def cross_validate(
    df: DataFrame, n_folds: int, evaluate: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``evaluate(train, test)`` per ``fold``, concurrently unless the input is large, and union the results."""

    def evaluate_fold(fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        result_df = evaluate(
            df.where(~in_fold).drop("fold"), df.where(in_fold).drop("fold")
        )
        return materialize(result_df.select(F.lit(fold).alias("fold"), "*"))

    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, evaluate_fold, range(n_folds), df.count()),
    )


def sample_rows(df: DataFrame, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``n`` rows without replacement from a DataFrame that has no unique key.

    Duplicate rows are counted and numbered, so each copy has its own chance of being sampled.
    """
    columns = df.columns
    chunks_df = (
        df.groupBy(*columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_RUN)))
        )
    )
    last_copy = F.least("_copies", F.col("_first") + (_COPIES_PER_RUN - 1))
    numbered_df = spread(chunks_df, *columns, "_first").select(
        *columns,
        F.to_json(F.struct(*columns)).alias("_row"),
        F.explode(F.sequence("_first", last_copy)).alias("_copy"),
    )
    return (
        mark_test_rows(numbered_df, ["_row", "_copy"], n, seed)
        .where("is_test")
        .select(*columns)
    )


def sample_by_hash(
    df: DataFrame,
    key_cols: Sequence[str],
    n: int,
    n_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a small deterministic sample of a DataFrame with ``n_rows`` rows, e.g. for model landmarks or thresholds.

    Hashes are uniformly distributed, so a hash filter reduces the input to a small multiple of ``n`` before sorting.
    """
    max_hash = min(16**32 * (2 * n + 100) // max(n_rows, 1), 16**32 - 1)
    # Salt the seed: with the train/test split's hash, the training set would contain no low-hash rows.
    hashed_df = df.withColumn("_hash", shuffle_key(f"sample:{seed}", *key_cols))
    return (
        hashed_df.where(F.col("_hash") <= f"{max_hash:032x}")
        .orderBy("_hash")
        .limit(n)
        .drop("_hash")
    )


def _count_hash_prefixes(
    hashed_df: DataFrame, max_groups: int
) -> dict[str, list[tuple[str, int]]]:
    rows = (
        hashed_df.groupBy("_stratum", "_prefix").count().limit(max_groups + 1).collect()
    )
    if len(rows) > max_groups:
        raise ValueError(f"cannot stratify by more than {MAX_STRATA} classes")
    return {
        stratum: [row[1:] for row in group]
        for stratum, group in groupby(sorted(rows), lambda row: row[0])
    }


def _map_lookup(mapping: dict, key: Column) -> Column:
    return (
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[key]
        if mapping
        else F.lit(None)
    )


def _test_row_count(test_size: TestSize, n_rows: int) -> int:
    if isinstance(test_size, int):
        return min(test_size, n_rows)
    # Use Fraction so that 7% of 100 rows is 7; floating point gives 7.000000000000001, which rounds up to 8.
    return math.ceil(Fraction(test_size).limit_denominator(10**12) * n_rows)
