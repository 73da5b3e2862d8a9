"""Pre-filter join inputs without a shuffle, so that text is shuffled only for rows that may match.

Implements a blocked Bloom filter (Putze, Sanders and Singler 2007) in Spark SQL. Each key hashes to one block (a row of
a small table) and one bit in each of its words. The table is broadcast, and its size is bounded for any number of keys.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import hash_bucket
from likemind.storage import materialize

# Caps the filter at 64 MB. The false positive rate is 1% at 50 million keys and about 67% at 200 million.
MAX_BLOCKS = 1 << 20
_KEYS_PER_BLOCK = 32
_FULL_BLOCK = 200
_WORD_COLUMNS = [f"filter_word_{i}" for i in range(8)]


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on the ``key`` columns. ``blocks`` is None if the filter is so saturated that most rows pass."""

    key: list[str]
    n_blocks: int
    blocks: DataFrame | None

    @classmethod
    def of(cls, keys: DataFrame, max_blocks: int = MAX_BLOCKS) -> "KeyFilter":
        """Build a filter from a materialized table, using all its columns as the key. NULL is a valid key value."""
        n_keys = keys.count()
        n_blocks = min(max_blocks, math.ceil((n_keys + 1) / _KEYS_PER_BLOCK))
        if n_keys > _FULL_BLOCK * n_blocks:
            return cls(keys.columns, n_blocks, None)
        words = (F.bit_or(mask).alias(word) for word, mask in _word_bit_masks())
        blocks = (
            _with_filter_hashes(keys, keys.columns, n_blocks)
            .groupBy("filter_block")
            .agg(*words)
        )
        return cls(keys.columns, n_blocks, materialize(blocks))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``may_match``: true for every row whose key is in the filter, plus false positives. Key types must match."""
        if self.blocks is None:
            return df.withColumn("may_match", F.lit(True))
        all_bits_set = reduce(
            and_,
            (F.col(word).bitwiseAND(mask) != 0 for word, mask in _word_bit_masks()),
        )
        probed = _with_filter_hashes(df, self.key, self.n_blocks).join(
            F.broadcast(self.blocks), "filter_block", "left"
        )
        return probed.select(
            *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("may_match")
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches. Each result scans ``df`` separately."""
        marked = self.mark(df)
        return marked.where("NOT may_match").drop("may_match"), marked.where(
            "may_match"
        ).drop("may_match")


def _with_filter_hashes(df: DataFrame, key: list[str], n_blocks: int) -> DataFrame:
    return df.withColumns(
        {
            "filter_block": hash_bucket(n_blocks, *key),
            "filter_draw": F.xxhash64(F.lit(1), *key),
        }
    )


def _word_bit_masks() -> list[tuple[str, Column]]:
    """Pair each word column with the key's single-bit mask, selected by six bits of the ``filter_draw`` hash."""
    return [
        (word, F.expr(f"shiftleft(1L, int(filter_draw >> {6 * i} & 63))"))
        for i, word in enumerate(_WORD_COLUMNS)
    ]
