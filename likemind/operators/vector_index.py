"""A vector index of points clustered into regions, which can be saved so later searches skip clustering and writing.

A saved index is partitioned by region on disk, so a search reads only the regions it probes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.geometry import (
    KMEANS_ITERATIONS,
    Geometry,
    NormBands,
    Partition,
)
from likemind.functions.hashing import hash_bucket
from likemind.functions.scan import cluster_into_blocks
from likemind.functions.vectors import from_matrix, norm, to_matrix
from likemind.operators.splits import sample_by_hash
from likemind.session import spread
from likemind.sources.output import Output
from likemind.storage import is_complete, materialize, materialize_with_count, release

SHARD_ROWS = 131_072
MAX_REGIONS = 4_096
# Approximate number of training points sampled per region. All points are assigned to a region after training.
SAMPLE_PER_REGION = 256
# Region sizes are skewed, so keep the average region well below the shard size.
_REGIONS_PER_SHARD = 4
# Norm layers are split at sample quantiles, so their sizes are nearly uniform.
_LAYERS_PER_SHARD = 1.25
# Norm layers prune little unless the ratio of the 99th-percentile norm to the median exceeds this value.
_LENGTH_SPREAD = 1.5
_MATRIX = pa.list_(pa.list_(pa.float64()))


@dataclass(frozen=True)
class VectorIndex:
    """Points labelled by ``region``, with a shard count, centre and extent for each of up to ``MAX_REGIONS`` regions.

    A single-shard index has one region and no centres or extents. Saved points also have their in-shard ``block``.
    """

    points: DataFrame
    geometry: Geometry
    shards: dict[int, int]
    centres: np.ndarray | None = None
    extents: np.ndarray | None = None

    @property
    def is_single_shard(self) -> bool:
        """Whether all points fit in a single task."""
        return self.centres is None

    @classmethod
    def build(
        cls,
        points: DataFrame,
        n_points: int,
        geometry: Geometry,
        shard_rows: int = SHARD_ROWS,
        by_norm: bool = False,
    ) -> "VectorIndex":
        """Build an index by clustering a materialized ``(point, vector)`` DataFrame with ``n_points`` rows.

        ``by_norm`` suits exact dot-product search: if norms vary enough, points are bucketed into norm layers instead.
        If not, they are clustered into a few large regions, since such a search probes most regions for each query.
        """
        if n_points <= shard_rows:
            return cls(points.withColumn("region", F.lit(0)), geometry, {0: 1})
        regions_per_shard = _LAYERS_PER_SHARD if by_norm else _REGIONS_PER_SHARD
        n_regions = min(
            MAX_REGIONS, math.ceil(regions_per_shard * n_points / shard_rows)
        )
        norm_layers = (
            build_norm_layers(points, n_points, shard_rows) if by_norm else None
        )
        partition = norm_layers or k_means(points, n_points, geometry, n_regions)

        @F.arrow_udf("region int, extent array<double>")
        def assign_region(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors)
            regions = partition.locate(matrix)
            extents = from_matrix(geometry.extents(matrix, partition.centres[regions]))
            return pa.StructArray.from_arrays(
                [pa.array(regions), extents], ["region", "extent"]
            )

        assigned = materialize(
            points.withColumn("place", assign_region("vector")).select(
                *points.columns, "place.*"
            )
        )
        extent_dim = geometry.extents(partition.centres, partition.centres).shape[1]
        max_extent = F.array(*(F.max(F.col("extent")[i]) for i in range(extent_dim)))
        regions, sizes, extents = zip(
            *sorted(assigned.groupBy("region").agg(F.count("*"), max_extent).collect())
        )
        shards = {
            region: math.ceil(size / shard_rows) for region, size in zip(regions, sizes)
        }
        return cls(
            assigned.drop("extent"),
            geometry,
            shards,
            partition.centres[list(regions)],
            np.array(extents),
        )

    def save(self, folder: str, provenance: str) -> "VectorIndex":
        """Write the index to ``folder``, overwriting any existing one, and return it backed by the saved files.

        ``provenance`` identifies the source data. It is cleared first and written last to invalidate partial writes.
        """
        output = Output(self.points.sparkSession, folder)
        geometry = self.geometry

        def assign_blocks(shard: pa.Table) -> pa.Table:
            ordered = shard.drop(["shard"]).sort_by("point")
            return ordered.append_column(
                "block", [cluster_into_blocks(geometry, to_matrix(ordered["vector"]))]
            )

        bounds = (
            [None, None]
            if self.is_single_shard
            else [self.centres.tolist(), self.extents.tolist()]
        )
        header = output.spark.createDataFrame(
            pa.table(
                [
                    [list(self.shards)],
                    [list(self.shards.values())],
                    *(pa.array([rows], _MATRIX) for rows in bounds),
                ],
                ["regions", "shards", "centres", "extents"],
            )
        )
        if is_complete(output.spark, output.path("header")):
            output.table(
                "header", header.withColumn("provenance", F.lit(None).cast("string"))
            )
        sharded = self.points.withColumn(
            "shard", hash_bucket(lookup_by_region(self.shards), "point")
        )
        schema = self.points.withColumn("block", F.lit(0)).schema.toNullable()
        labelled = (
            spread(sharded, "region", "shard")
            .groupBy("region", "shard")
            .applyInArrow(assign_blocks, schema)
        )
        labelled.write.parquet(
            output.path("points"),
            "overwrite",
            None if self.is_single_shard else "region",
        )
        output.table("header", header.withColumn("provenance", F.lit(provenance)))
        return replace(self, points=output.spark.read.parquet(output.path("points")))

    @classmethod
    def load_if_saved(
        cls, spark: SparkSession, folder: str, provenance: str, geometry: Geometry
    ) -> "VectorIndex | None":
        """Load the index from ``folder`` if it is fully written and matches ``provenance``, else return ``None``."""
        header = (
            is_complete(spark, f"{folder}/header")
            and spark.read.parquet(f"{folder}/header").first()
        )
        if not header or header.provenance != provenance:
            return None
        bounds = (rows and np.array(rows) for rows in (header.centres, header.extents))
        return cls(
            spark.read.parquet(f"{folder}/points"),
            geometry,
            dict(zip(header.regions, header.shards)),
            *bounds,
        )


@dataclass(frozen=True)
class IndexStore:
    """An on-disk cache of named indexes, which are invalidated when the ``provenance`` of their points changes."""

    folder: str
    provenance: str
    shard_rows: int = SHARD_ROWS

    def get(self, name: str, points: DataFrame, geometry: Geometry) -> VectorIndex:
        """Load the saved index, or build and save it. ``points`` is read only on a cache miss."""
        folder = f"{self.folder}/{name}"
        provenance = f"{self.provenance}, shards of {self.shard_rows}"
        if saved_index := VectorIndex.load_if_saved(
            points.sparkSession, folder, provenance, geometry
        ):
            return saved_index
        return VectorIndex.build(
            *store_vectors(points), geometry, self.shard_rows
        ).save(folder, provenance)


def k_means(
    points: DataFrame, n_points: int, geometry: Geometry, n_regions: int
) -> Partition:
    """Run Lloyd's algorithm on a hash-based sample. Executors assign and sum points; only centroids are collected."""
    initial_centres = to_matrix(
        sample_by_hash(points, ["point"], n_regions, n_points).toArrow()["vector"]
    )
    partition = Partition(
        geometry,
        np.unique(geometry.coordinates(initial_centres), axis=0),
        initial_centres,
    )
    is_sampled = (
        hash_bucket(max(1, n_points // (SAMPLE_PER_REGION * n_regions)), "point") == 0
    )
    sample = materialize(spread(points.where(is_sampled), "point").select("vector"))
    for _ in range(KMEANS_ITERATIONS):
        means = _region_means(sample, partition)
        partition = Partition(
            geometry, *np.split(means, [partition.centroids.shape[1]], axis=1)
        )
    release(sample)
    return partition


def build_norm_layers(
    points: DataFrame, n_points: int, shard_rows: int
) -> NormBands | None:
    """Build norm layers that each fill most of a shard, or return ``None`` if the sampled norms vary too little."""
    n_layers = min(MAX_REGIONS, math.ceil(_LAYERS_PER_SHARD * n_points / shard_rows))
    is_sampled = (
        hash_bucket(max(1, n_points // (SAMPLE_PER_REGION * n_layers)), "point") == 0
    )
    sample = points.where(is_sampled).select(norm("vector"), F.size("vector")).toArrow()
    norms = sample[0].to_numpy()
    if not np.quantile(norms, 0.99) > _LENGTH_SPREAD * np.median(norms):
        return None
    boundaries = np.quantile(norms, 1 - np.arange(1, n_layers) / n_layers)
    return NormBands(boundaries, np.zeros((n_layers, sample[1][0].as_py())))


def store_vectors(table: DataFrame) -> tuple[DataFrame, int]:
    """Cast ``vector`` to double precision and return the materialized DataFrame with its row count."""
    return materialize_with_count(
        table.withColumn("vector", F.col("vector").cast("array<double>"))
    )


def lookup_by_region(mapping: dict[int, int]) -> Column:
    """Return a column that looks up each row's ``region`` in ``mapping``."""
    return F.expr(
        f"array({', '.join(str(mapping.get(region, 0)) for region in range(max(mapping) + 1))})[region]"
    )


def _region_means(points: DataFrame, partition: Partition) -> np.ndarray:
    """Return one row per non-empty region: its mean coordinates concatenated with its mean vector."""

    def sum_by_region(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"])
            terms = np.column_stack(
                [
                    partition.geometry.coordinates(vectors),
                    vectors,
                    np.ones(len(vectors)),
                ]
            )
            regions, region_indices = np.unique_inverse(partition.locate(vectors))
            totals = np.column_stack(
                [np.bincount(region_indices, column) for column in terms.T]
            )
            yield pa.record_batch({"region": regions, "sums": from_matrix(totals)})

    partials = points.mapInArrow(
        sum_by_region, "region int, sums array<double>"
    ).select("region", F.posexplode("sums"))
    sums = (
        partials.groupBy("region", "pos")
        .sum("col")
        .toArrow()
        .sort_by([("region", "ascending"), ("pos", "ascending")])
    )
    totals = sums[2].to_numpy().reshape(-1, sums["pos"][-1].as_py() + 1)
    return totals[:, :-1] / totals[:, -1:]
