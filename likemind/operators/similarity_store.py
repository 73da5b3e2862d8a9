"""An item similarity table that is updated incrementally as new ratings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.similarity import Measure, required_sums
from likemind.operators.overlaps import HOT_DEGREE, Profiles, tiled_join
from likemind.sources.upserts import UpsertTable
from likemind.storage import list_committed_versions, fingerprint, materialize


class SimilarityStore:
    """Stores the rating total and count per ``(user, item)`` cell, and the sums per item pair, in one directory.

    A measure is computed from additive sums, so a changed cell is applied by subtracting its old terms from the
    affected pairs and adding the new ones. Only the users in the incoming batch are joined.
    """

    def __init__(self, spark: SparkSession, folder: str, measure: Measure):
        self.spark = spark
        self.folder = folder
        self.measure = measure
        self.sums = required_sums([measure])
        self.cells = UpsertTable(spark, f"{folder}/cells", ["user", "item"])
        self.pairs = UpsertTable(spark, f"{folder}/similarities", ["subject", "other"])

    def merge(self, ratings: DataFrame, delivery: int) -> None:
        """Idempotently merge a batch of valid ratings, using ``delivery`` as an increasing batch id.

        Pairs are written before cells, so a merge that fails between the two writes can be completed by a retry.
        Raises ``ValueError`` if new ratings have a reused or out-of-order batch id, or if the measure has changed.
        """
        latest_version = self.cells.latest_version()
        self._sign_for(ratings, delivery)
        if latest_version is not None and latest_version >= delivery:
            return
        incoming = ratings.groupBy("user", "item").agg(
            F.sum("rating").alias("total"), F.count("*").alias("n")
        )
        if latest_version is None:
            cells = materialize(incoming)
            pairs = Profiles.of(
                cells.withColumn("rating", F.expr("total / n")), "item"
            ).overlap_sums(self.sums)
        else:
            cells, pairs = self._changes(materialize(incoming), delivery)
        self.pairs.upsert(
            pairs.withColumn("similarity", self.measure.value()), delivery
        )
        self.cells.upsert(cells, delivery)

    def similarities(self, before: int | None = None) -> DataFrame:
        """``(subject, other, n_common, similarity)`` with ``subject < other``, now or ``before`` a delivery."""
        return (
            self.pairs.read(before)
            .where("subject < other")
            .select("subject", "other", "n_common", "similarity")
        )

    def _sign_for(self, ratings: DataFrame, delivery: int) -> None:
        """Validate a batch against the log of previous batches, then record its measure and fingerprint."""
        log_path = f"{self.folder}/receipts"
        measure = repr(self.measure)
        checksum = fingerprint(ratings.select("user", "item", "rating"))
        batch_ids = list_committed_versions(self.spark, log_path, "delivery")
        if batch_ids:
            reference_id = delivery if delivery in batch_ids else batch_ids[-1]
            stored_entry = self.spark.read.parquet(
                f"{log_path}/delivery={reference_id}"
            ).first()
            if stored_entry.measure != measure:
                raise ValueError(
                    f"the store in {self.folder} was built for another measure"
                )
            if delivery in batch_ids and stored_entry.content == checksum:
                return
            if delivery <= batch_ids[-1]:
                raise ValueError(
                    f"delivery number {delivery} is used up in {self.folder}; these ratings are new"
                )
            if self.cells.latest_version() != batch_ids[-1]:
                raise ValueError(f"delivery {batch_ids[-1]} must be completed first")
        entry = (
            self.spark.range(1, numPartitions=1)
            .select(F.lit(measure), F.lit(checksum))
            .toDF("measure", "content")
        )
        entry.write.mode("overwrite").parquet(f"{log_path}/delivery={delivery}")

    def _changes(
        self, incoming: DataFrame, delivery: int
    ) -> tuple[DataFrame, DataFrame]:
        existing = self.cells.read().join(incoming, "user", "left_semi")
        cells = materialize(
            existing.selectExpr("*", "total / n AS old", "false AS changed")
            .unionByName(
                incoming.withColumn("changed", F.lit(True)), allowMissingColumns=True
            )
            .groupBy("user", "item")
            .agg(
                *map(
                    F.expr,
                    (
                        "sum(total) AS total",
                        "sum(n) AS n",
                        "max(old) AS old",
                        "max(changed) AS changed",
                    ),
                )
            )
        )
        changed = cells.where("changed")
        left = changed.selectExpr(
            "user", "item AS subject", "total / n AS new_x", "old AS old_x"
        )
        right = cells.selectExpr(
            "user", "item AS other", "total / n AS new_y", "old AS old_y", "changed"
        )
        terms = (
            tiled_join(left, right, ["user"], HOT_DEGREE)
            .where("subject <= other OR NOT changed")
            .selectExpr(
                "subject",
                "other",
                "stack(2, 1, new_x, new_y, -1, old_x, old_y) AS (sign, x, y)",
            )
            .dropna()
            .selectExpr(
                "least(subject, other) AS subject",
                "greatest(subject, other) AS other",
                "if(subject < other, x, y) AS x",
                "if(subject < other, y, x) AS y",
                "sign",
            )
        )
        deltas = terms.groupBy("subject", "other").agg(
            *(
                F.expr(f"sum(sign * ({term})) AS delta_{name}")
                for name, term in self.sums.items()
            )
        )
        # Subtracting a term can leave floating-point error where the exact sum is 0.
        totals = {name: f"coalesce({name}, 0) + delta_{name}" for name in self.sums}
        update_exprs = (
            f"if(abs({total}) < 1e-12, 0, {total}) AS {name}"
            for name, total in totals.items()
        )
        pairs = deltas.join(
            self.pairs.read(before=delivery), ["subject", "other"], "left"
        )
        return changed.select("user", "item", "total", "n"), pairs.selectExpr(
            "subject", "other", *update_exprs
        )
