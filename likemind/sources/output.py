"""Output directory for a job's tables, reports and models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from likemind.session import run_concurrently, with_shuffle_cleanup
from likemind.storage import new_scratch_path

log = logging.getLogger(__name__)


class Output:
    """Writer for named Parquet tables in one directory. A rerun overwrites only those tables.

    ``folder`` defaults to a new directory under the shared checkpoint directory.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named table or model."""
        return f"{self.folder}/{name}"

    def table(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        with_shuffle_cleanup(frame).write.mode("overwrite").parquet(self.path(name))
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(frame.schema).parquet(self.path(name))

    def tables(self, **frames: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently and return DataFrames that read them back, in argument order."""
        return run_concurrently(
            self.spark, lambda name: self.table(name, frames[name]), frames
        )
