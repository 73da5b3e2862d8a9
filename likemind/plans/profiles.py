"""Reports that span multiple rating datasets or training runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.operators.ratings import profile
from likemind.operators.training_logs import mark_checkpoints
from likemind.plans import books, jokes, movie_ratings
from likemind.sources.tables import read_table


def rating_sets_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the movie, joke and book ratings by size, range, mean and sparsity."""
    readers = {
        "movies": movie_ratings.read_ratings,
        "jokes": jokes.read_ratings,
        "books": books.read_ratings,
    }
    profiles = (
        profile(reader(spark, data_dir)).select(F.lit(name).alias("rating_set"), "*")
        for name, reader in readers.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def training_best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training logs and flag the checkpointed epochs and each run's best epoch."""
    return mark_checkpoints(read_table(spark, data_dir, "training_logs"))
