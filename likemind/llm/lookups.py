"""Many-to-one joins that tolerate arbitrary key skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets, hash_bucket

ROWS_PER_SALT = 10_000
SALTED_KEYS = 200_000


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, salt_by: str
) -> DataFrame:
    """Join ``df`` to the materialized ``lookup`` table, which has one row per ``key``, using a null-safe salted join.

    Unmatched rows are dropped. ``count_col`` in ``lookup`` holds the number of ``df`` rows per key. Each key gets
    a proportional number of salts, and its rows are distributed across them by a hash of ``salt_by``. Only keys with
    more than 1 / :data:`SALTED_KEYS` of all rows get multiple salts, which bounds the broadcast list of hot keys.
    """
    total_rows = lookup.agg(F.sum(count_col)).first()[0] or 0
    n_salts = F.ceil(F.col(count_col) / max(ROWS_PER_SALT, total_rows / SALTED_KEYS))
    hot_keys = lookup.where(n_salts > 1).select(
        F.col(key).alias("hot_key"), n_salts.alias("salts")
    )
    salted_df = df.join(
        F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("hot_key")), "left"
    ).select(
        *df.columns,
        hash_bucket(F.coalesce("salts", F.lit(1)), salt_by).alias("row_salt"),
    )
    salted_lookup = lookup.withColumnRenamed(key, "table_key").withColumn(
        "table_salt", explode_buckets(n_salts)
    )
    join_condition = F.col(key).eqNullSafe(F.col("table_key")) & (
        F.col("row_salt") == F.col("table_salt")
    )
    return salted_df.join(salted_lookup, join_condition).drop(
        "row_salt", "table_key", "table_salt"
    )
