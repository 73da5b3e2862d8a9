"""Tests for skewed joins where one hot key accounts for a third of all rows."""

import pytest
from pyspark.sql import functions as F

from likemind.llm.lookups import ROWS_PER_SALT, salted_lookup
from likemind.llm.simhash import find_near_duplicate_groups
from likemind.storage import materialize

N_ROWS = 30 * ROWS_PER_SALT


@pytest.fixture
def plain_shuffles(configure):
    """Disable AQE and automatic broadcast joins so Spark does not mitigate the skew itself."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
        }
    )


def max_partition_fraction(df):
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    counts = [count for _, count in partition_ids.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_salted_lookup_distributes_hot_key_and_matches_each_row_once(
    spark, plain_shuffles, hot_key
):
    skewed_df = spark.range(N_ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 1000) AS key"
    )
    lookup_df = materialize(
        skewed_df.groupBy("key")
        .count()
        .where("NOT key <=> 7")
        .withColumn("echo", F.col("key"))
    )
    joined_df = salted_lookup(skewed_df, lookup_df, "key", "count", "id")
    assert joined_df.columns == ["id", "key", "count", "echo"]
    expected = skewed_df.where("NOT key <=> 7").count()
    assert (
        joined_df.selectExpr(
            "count(*)", "count(DISTINCT id)", "count_if(key <=> echo)"
        ).first()
        == (expected,) * 3
    )
    assert max_partition_fraction(joined_df.where("id % 3 = 0")) < 0.5


def test_large_duplicate_group_is_distributed_across_partitions(spark, plain_shuffles):
    docs = spark.range(N_ROWS).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'same', string(id % 100)) AS text"
    )
    duplicates_df = find_near_duplicate_groups(docs).where("doc_id % 3 = 1")
    assert duplicates_df.groupBy("component_id").count().collect() == [(1, N_ROWS // 3)]
    assert max_partition_fraction(duplicates_df) < 0.5
