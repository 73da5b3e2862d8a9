"""Helpers for building small tables and comparing results."""

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from likemind.sources.tables import SCHEMAS
from likemind.storage import materialize


def frame(spark: SparkSession, schema: str, records) -> DataFrame:
    """Create a small DataFrame from tuples."""
    return spark.createDataFrame(_arrow_table(schema, records), schema)


def make_cells_df(
    spark: SparkSession, ratings: dict, id_type: str = "long"
) -> DataFrame:
    """Create a materialized ratings DataFrame from ``{(user, item): rating}``."""
    schema = f"user {id_type}, item {id_type}, rating double"
    return materialize(
        frame(spark, schema, [(*pair, rating) for pair, rating in ratings.items()])
    )


def make_clustered_cells(n_clusters: int, size: int) -> dict:
    """Generate clusters of ``size`` users who each rate ten of their cluster's ``size`` items, with randomized IDs."""
    rng = np.random.default_rng(2)
    users, items = (
        rng.permutation(n_clusters * size).reshape(n_clusters, size).tolist()
        for _ in range(2)
    )
    pairs = [
        (user, item)
        for user_ids, item_ids in zip(users, items)
        for user in user_ids
        for item in rng.choice(item_ids, 10, False)
    ]
    return {(user, int(item)): float(rng.integers(1, 6)) for user, item in pairs}


def write_table(
    data_dir: str, name: str, records, file_name: str | None = None
) -> None:
    """Write tuples to Parquet using the named input table's schema. Omitted trailing columns are NULL."""
    pq.write_table(
        _arrow_table(SCHEMAS[name], records),
        Path(data_dir, f"{file_name or name}.parquet"),
    )


def rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, NULLs first."""
    return sorted(map(tuple, result.collect()), key=_nulls_first)


def count_shuffled_rows(spark: SparkSession, action: Callable) -> int:
    """Run an action and return the total number of shuffle records written by its stages."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def collect_stage_metrics(spark: SparkSession, action: Callable) -> list:
    """Run an action and return the metrics for each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stage_infos = filter(None, map(tracker.getStageInfo, stage_ids))
    return [
        store.lastStageAttempt(stage.stageId)
        for stage in stage_infos
        if stage.numCompletedTasks
    ]


def _nulls_first(value) -> tuple:
    return value is not None, (
        list(map(_nulls_first, value)) if isinstance(value, (list, tuple)) else value
    )


def _arrow_table(schema: str, records) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floating-point values may differ in the ninth decimal."""
    tables = [
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    assert len(tables[0]) == len(tables[1])
    scalar_fields = [
        field for field in tables[0].schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    left, right = (table.sort_by(sort_keys) for table in tables)
    for name in left.column_names:
        _assert_same_values(
            left[name].combine_chunks(), right[name].combine_chunks(), name
        )


def _assert_same_values(left: pa.Array, right: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        np.array(left.is_null()), np.array(right.is_null()), f"nulls of {name}"
    )
    left, right = left.drop_null(), right.drop_null()
    if pa.types.is_nested(left.type):
        _assert_same_values(
            pc.list_value_length(left),
            pc.list_value_length(right),
            f"lengths of {name}",
        )
        _assert_same_values(left.flatten(), right.flatten(), name)
        return
    assert left.type == right.type, name
    if pa.types.is_floating(left.type):
        np.testing.assert_allclose(
            np.array(left), np.array(right), rtol=1e-9, atol=2e-9, err_msg=name
        )
    else:
        np.testing.assert_array_equal(np.array(left), np.array(right), name)
