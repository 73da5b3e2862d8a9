"""A versioned Parquet table that supports upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.storage import list_committed_versions

SNAPSHOT_EVERY = 16


class UpsertTable:
    """A merge-on-read table: each version stores its changes in its own directory, and reads keep the latest per key.

    The cost of an upsert therefore scales with the changes rather than the table size. Uncommitted
    versions are ignored and writes are idempotent, so replaying a version after a failure is safe.
    A full snapshot is written every ``snapshot_every`` versions to limit read amplification;
    directories older than the latest snapshot are no longer read and may be archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        snapshot_every: int = SNAPSHOT_EVERY,
    ):
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max((version for _, version in self._live()), default=None)

    def upsert(self, changes: DataFrame, version: int) -> None:
        """Upsert rows by key, unless this version or a later one is already committed."""
        active_versions = self._live()
        if active_versions and active_versions[-1][1] >= version:
            # A stateful stream must still consume the entire batch in order to commit its state.
            changes.write.format("noop").mode("overwrite").save()
            return
        rows = changes.withColumn("_version", F.lit(version).cast("long"))
        kind = "changes"
        if len(active_versions) >= self.snapshot_every:
            rows = self._latest(self._scan(active_versions).unionByName(rows))
            kind = "snapshot"
        rows.write.mode("overwrite").parquet(f"{self.folder}/{kind}={version}")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row for each key, optionally using only versions earlier than ``before``."""
        active_versions = self._live(before)
        if not active_versions:
            raise FileNotFoundError(f"nothing has been stored in {self.folder}")
        rows = self._scan(active_versions)
        return (rows if len(active_versions) == 1 else self._latest(rows)).drop(
            "_version"
        )

    def _live(self, before: int | None = None) -> list[tuple[str, int]]:
        """Return ``(kind, version)`` for the latest snapshot and all subsequent changes, oldest first."""

        def list_versions(kind: str) -> list[tuple[str, int]]:
            committed_versions = list_committed_versions(self.spark, self.folder, kind)
            return [
                (kind, version)
                for version in committed_versions
                if before is None or version < before
            ]

        snapshot = list_versions("snapshot")[-1:]
        return snapshot + [
            entry
            for entry in list_versions("changes")
            if not snapshot or entry[1] > snapshot[0][1]
        ]

    def _scan(self, versions: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self.folder}/{kind}={version}" for kind, version in versions)
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "_version").alias(name)
            for name in rows.columns
            if name not in self.key
        ]
        return rows.groupBy(*self.key).agg(*latest_values).select(*rows.columns)
