"""Deterministic pseudo-randomness from hashed row keys, independent of task retries and file layout."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def shuffle_key(seed: int | str, *key_cols: str) -> Column:
    """Return the hex MD5 of ``seed:key1:key2...``. Sorting by it gives a reproducible random order."""
    return F.md5(
        F.concat_ws(
            ":", F.lit(str(seed)), *(F.col(name).cast("string") for name in key_cols)
        )
    )


def hash_bucket(n_buckets: int | Column, *key_cols: str | Column) -> Column:
    """Hash the key columns to a uniformly distributed bucket id from 0 to ``n_buckets - 1``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: int | Column) -> Column:
    """Explode each row into one row per bucket id from 0 to ``n_buckets - 1``. ``n_buckets`` must be positive."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets).cast("int") - 1))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers that maps 0 to 0."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
