"""Nearest-neighbour search for dense data where nearly all profiles overlap, e.g. many users rating a few items.

A self-join would produce one row per subject pair and link. Instead, each subject is packed into a single row, and
each task compares a tile of query subjects with a tile of candidate subjects, computing all overlap sums with a
few matrix multiplications. A task emits only its top ``k`` neighbours per query. For terminology, see
:mod:`likemind.operators.overlaps`.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.functions.scan import rounded
from likemind.functions.similarity import (
    COSINE,
    EUCLID,
    EUCLID_SQUARED,
    MSD,
    PEARSON,
    Measure,
)
from likemind.operators.ordering import top_per_group
from likemind.session import partitions_for
from likemind.storage import materialize_with_count

MAX_LINKS = 2_048
TILE_SUBJECTS = 4_096
_ASKED_PER_PRODUCT = 256
_MATRIX_MEASURES = [
    measure.rounded() for measure in (PEARSON, COSINE, EUCLID, EUCLID_SQUARED, MSD)
]


def supports_dense(profiles: DataFrame, measures: Sequence[Measure]) -> bool:
    """Return whether every measure has a matrix form and there are at most ``MAX_LINKS`` distinct links."""
    has_matrix_form = all(measure.rounded() in _MATRIX_MEASURES for measure in measures)
    return has_matrix_form and profiles.select("link").distinct().count() <= MAX_LINKS


def nearest(
    profiles: DataFrame,
    asked: DataFrame,
    measures: Sequence[Measure],
    k: int,
    tile_subjects: int = TILE_SUBJECTS,
) -> DataFrame:
    """Return the ``k`` most similar neighbours with positive weight for each ``(subject, link)`` query in ``asked``.

    ``profiles`` has the columns ``(subject, link, rating, value)``. The output matches ``Neighbourhoods.nearest``.
    """
    spark = profiles.sparkSession
    cell_lists = profiles.groupBy("subject").agg(
        F.collect_list(F.struct("link", "rating", "value")).alias("cells")
    )
    packed, n_subjects = materialize_with_count(cell_lists)
    n_rows = partitions_for(
        spark, asked.count(), _ASKED_PER_PRODUCT, 16 * tile_subjects
    )
    n_columns = max(1, math.ceil(n_subjects / tile_subjects))
    tile_row = hash_bucket(n_rows, "subject", "link")
    tile_column = hash_bucket(n_columns, "subject")
    query_df = (
        asked.join(packed, "subject")
        .withColumn("row", tile_row)
        .withColumn("column", explode_buckets(n_columns))
    )
    candidate_df = packed.withColumn("row", explode_buckets(n_rows)).withColumn(
        "column", tile_column
    )
    left, right = (
        df.toDF(*df.columns)
        .withColumn("tile", F.col("row") * n_columns + F.col("column"))
        .repartitionById(n_rows * n_columns, "tile")
        .groupBy("tile")
        for df in (query_df, candidate_df)
    )

    def find_top_k_in_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        results = (
            list(_best(queries, candidates.sort_by("subject"), measures, k))
            if len(candidates)
            else []
        )
        return pa.concat_tables(results) if results else pa.table({})

    schema = asked.selectExpr(
        "subject",
        "link",
        "subject AS other",
        "0 AS slot",
        "0D AS weight",
        "0D AS value",
    ).schema
    tile_top_k = (
        left.cogroup(right)
        .applyInArrow(find_top_k_in_tile, schema.toNullable())
        .withColumn("n", F.lit(1))
    )
    return top_per_group(
        tile_top_k, ["subject", "link", "slot"], [F.desc("weight"), "other"], k
    )


def _best(
    queries: pa.Table, candidates: pa.Table, measures: Sequence[Measure], k: int
) -> Iterator[pa.Table]:
    links = pc.unique(pc.struct_field(pc.list_flatten(candidates["cells"]), "link"))
    ratings, values, has_cell = _build_dense_matrices(candidates["cells"], links)
    matched_queries = queries.filter(pc.is_in(queries["link"], links))
    for batch in matched_queries.to_batches(_ASKED_PER_PRODUCT):
        query_ratings, _, query_has_cell = _build_dense_matrices(batch["cells"], links)
        link_idx = pc.index_in(batch["link"], links).to_numpy()
        self_idx = (
            pc.index_in(batch["subject"], candidates["subject"])
            .fill_null(-1)
            .to_numpy()
        )
        is_neighbour = (has_cell[:, link_idx].T > 0) & (
            np.arange(len(candidates)) != self_idx[:, None]
        )
        similarities = _similarity_matrices(
            query_ratings, query_has_cell, ratings, has_cell
        )
        for measure_idx, measure in enumerate(measures):
            weights = (
                rounded(similarities[measure.name]())
                if measure.is_rounded
                else similarities[measure.name]()
            )
            weights = np.where(is_neighbour & (weights > 0), weights, 0)
            top_k_idx = np.argsort(-weights, axis=1, kind="stable")[:, :k]
            rows, ranks = np.nonzero(np.take_along_axis(weights, top_k_idx, axis=1))
            columns = top_k_idx[rows, ranks]
            yield pa.table(
                {
                    "subject": batch["subject"].take(rows),
                    "link": batch["link"].take(rows),
                    "other": candidates["subject"].take(columns),
                    "slot": np.full(len(rows), measure_idx, np.int32),
                    "weight": weights[rows, columns],
                    "value": values[columns, link_idx[rows]],
                }
            )


def _build_dense_matrices(
    cell_lists: pa.Array | pa.ChunkedArray, links: pa.Array
) -> np.ndarray:
    """Build rating, value and presence matrices with one column per entry of ``links``, dropping all other links."""
    link, rating, value = pc.list_flatten(cell_lists).flatten()
    rows = pc.list_parent_indices(cell_lists).to_numpy()
    columns = pc.index_in(link, links).fill_null(-1).to_numpy()
    matrices = np.zeros((3, len(cell_lists), len(links) + 1))
    matrices[:, rows, columns] = rating.to_numpy(), value.to_numpy(), np.ones(len(rows))
    return matrices[:, :, :-1]


def _similarity_matrices(
    x: np.ndarray, x_mask: np.ndarray, y: np.ndarray, y_mask: np.ndarray
) -> dict:
    """Map measure names from :mod:`likemind.functions.similarity` to functions computing their matrix (0 for NULL)."""
    n = x_mask @ y_mask.T
    sum_xy = x @ y.T
    sum_xx = x**2 @ y_mask.T
    sum_yy = x_mask @ y.T**2
    squared_distance = sum_xx + sum_yy - 2 * sum_xy
    squared_distance[squared_distance < 4e-15 * n * sum_xx] = 0

    def safe_divide(
        numerator: np.ndarray | float, denominator: np.ndarray, is_defined: np.ndarray
    ) -> np.ndarray:
        return np.divide(numerator, denominator, out=np.zeros_like(n), where=is_defined)

    def compute_pearson() -> np.ndarray:
        sum_x, sum_y = x @ y_mask.T, x_mask @ y.T
        scaled_var_x = n * sum_xx - sum_x**2
        scaled_var_y = n * sum_yy - sum_y**2
        scaled_cov = n * sum_xy - sum_x * sum_y
        has_variance = (scaled_var_x > 4e-15 * n * n * sum_xx) & (
            scaled_var_y > 4e-15 * n * n * sum_yy
        )
        correlation = safe_divide(
            scaled_cov, np.sqrt(np.abs(scaled_var_x * scaled_var_y)), has_variance
        )
        return np.where(n == 2, np.sign(correlation), correlation.clip(-1, 1))

    return {
        PEARSON.name: compute_pearson,
        COSINE.name: lambda: safe_divide(
            sum_xy, np.sqrt(sum_xx * sum_yy), sum_xx * sum_yy > 0
        ),
        EUCLID.name: lambda: safe_divide(1, 1 + np.sqrt(squared_distance), n > 0),
        EUCLID_SQUARED.name: lambda: safe_divide(1, 1 + squared_distance, n > 0),
        MSD.name: lambda: safe_divide(n, n + squared_distance, n > 0),
    }
