"""Loading, reshaping and splitting the movie ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import Scale, round_score
from likemind.operators.matrix import corner
from likemind.operators.ratings import (
    mean_cells,
    profile,
    rating_status,
    valid_ratings,
    with_mean,
)
from likemind.operators.splits import (
    TestSize,
    assign_folds,
    mark_test_rows,
    sample_rows,
    split_name,
)
from likemind.plans.common import CELL, TEST_SHARE
from likemind.sources.delimited import read_csv, write_csv
from likemind.sources.output import Output
from likemind.sources.tables import read_table
from likemind.storage import materialize

MOVIE_SCALE = (1.0, 5.0)


def to_rating_columns(df: DataFrame) -> DataFrame:
    """Rename a movie table's id columns to ``user`` and ``item``, as the operators expect."""
    return df.withColumnsRenamed({"user_id": "user", "movie_id": "item"})


def to_movie_columns(result: DataFrame) -> DataFrame:
    """Rename operator output columns to match the movie schema, e.g. ``user_id`` and ``movie_id``."""
    column_mapping = {
        "user": "user_id",
        "item": "movie_id",
        "item_index": "movie_index",
        "item_known": "movie_known",
    }
    return result.withColumnsRenamed(column_mapping)


def read_ratings(
    spark: SparkSession, data_dir: str, scale: Scale = MOVIE_SCALE
) -> DataFrame:
    """Read the rows with non-null ids and a rating within ``scale``, keeping duplicates."""
    return valid_ratings(
        to_rating_columns(read_table(spark, data_dir, "movie_ratings")), scale
    )


def read_cells(
    spark: SparkSession, data_dir: str, scale: Scale = MOVIE_SCALE
) -> DataFrame:
    """Read the rating matrix cells: the mean valid rating for each user-movie pair."""
    return mean_cells(read_ratings(spark, data_dir, scale))


def load_rating_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    scale: Scale = MOVIE_SCALE,
) -> DataFrame:
    """Load CSV files whose first three columns are user, movie and rating, and add a validation status to each row.

    Valid rows are written to ``ratings``. Invalid rows go to ``quarantine`` with the rejection reason and their
    raw field values, since unparseable values are treated as missing.
    """
    raw_df = read_csv(spark, csv_dir, "user string, item string, rating string")
    column_types = {"user": "long", "item": "long", "rating": "double"}
    cast_columns = (
        F.col(name).try_cast(dtype).alias(name) for name, dtype in column_types.items()
    )
    parsed_df = raw_df.select(*cast_columns, F.array(*column_types).alias("fields"))
    rating = F.when(~F.isnan("rating"), F.col("rating")).alias("rating")
    is_valid = F.col("status") == "ok"
    status_df = parsed_df.select(
        *CELL, rating, rating_status(scale).alias("status"), "fields"
    )
    checked_df = materialize(
        to_movie_columns(
            status_df.withColumn("fields", F.when(~is_valid, F.col("fields")))
        )
    )
    valid_df = checked_df.where(is_valid).drop("status", "fields")
    Output(spark, output_dir).tables(
        ratings=valid_df, quarantine=checked_df.where(~is_valid)
    )
    return checked_df.drop("fields")


def movie_ratings_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scale: Scale = MOVIE_SCALE,
) -> DataFrame:
    """Export the raw movie ratings as ``csv`` files and ingest them into a validated ratings table."""
    output = Output(spark, output_dir)
    write_csv(read_table(spark, data_dir, "movie_ratings"), output.path("csv"))
    return load_rating_files(spark, output.path("csv"), output.folder, scale=scale)


def movie_centered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-centre each user's ratings to remove user bias and make them comparable across users."""
    centred = round_score(F.col("rating") - F.col("mean")).alias("centered")
    cells = with_mean(read_cells(spark, data_dir))
    return to_movie_columns(
        cells.select(*CELL, "rating", F.col("mean").alias("user_mean"), centred)
    )


def movie_matrix_corner(
    spark: SparkSession, data_dir: str, *, rows: int = 10, columns: int = 10
) -> DataFrame:
    """Preview the first users and movies of a rating matrix that is too large to build in dense form."""
    return to_movie_columns(corner(read_ratings(spark, data_dir), rows, columns))


def movie_holdout_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    size: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ratings into ``test_events`` and mask their user-movie pairs so duplicates cannot leak into training."""
    events = read_ratings(spark, data_dir).select(*CELL, "rating")
    test_events = to_rating_columns(
        Output(spark, output_dir).table(
            "test_events", to_movie_columns(sample_rows(events, size, seed))
        )
    )
    cells = events.groupBy(*CELL).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_ratings")
    )
    return to_movie_columns(
        cells.join(
            test_events.groupBy(*CELL).agg(F.count("*").alias("n_drawn")),
            list(CELL),
            "left",
        )
        .fillna(0, "n_drawn")
        .withColumn("training_rating", F.when(F.col("n_drawn") == 0, F.col("rating")))
    )


def movie_train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_size: TestSize = TEST_SHARE,
    folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each user-movie pair to train or test and to a fold, with exact sizes, and write ``split_profile``."""
    output = Output(spark, output_dir)
    cells_with_folds = assign_folds(
        mark_test_rows(read_cells(spark, data_dir), CELL, test_size, seed),
        CELL,
        folds,
        seed,
    )
    split_df = output.table(
        "split",
        to_movie_columns(
            cells_with_folds.select(*CELL, "rating", split_name(), "fold")
        ),
    )
    output.table("split_profile", profile(to_rating_columns(split_df), ["split_name"]))
    return split_df
