"""Streaming jobs. They share aggregation logic with the batch jobs, so both produce the same tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale
from likemind.functions.similarity import Measure, get_measure
from likemind.operators.interactions import (
    EVENT_WEIGHTS,
    event_strengths,
    is_known_event,
)
from likemind.operators.overlaps import Profiles, neighbours
from likemind.operators.prediction import predict_from_item_table
from likemind.operators.ratings import valid_ratings
from likemind.operators.training_logs import get_best_epochs
from likemind.plans.articles import (
    to_article_columns,
    to_interaction_columns,
    read_titles,
)
from likemind.plans.common import CELL
from likemind.plans.movie_ratings import (
    MOVIE_SCALE,
    to_movie_columns,
    to_rating_columns,
    read_cells,
)
from likemind.sources.output import Output
from likemind.sources.tables import read_stream
from likemind.sources.upserts import UpsertTable
from likemind.storage import is_complete, materialize, scratch_scope
from likemind.streaming.runner import (
    FILES_PER_BATCH,
    foreach_batch_sink,
    run_streams,
    upsert_sink,
)


def follow_article_strengths(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    catalogue_dir: str,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert implicit feedback ``strengths`` from streaming click events. Unknown event types go to ``quarantine``.

    ``catalogue_dir`` is the data directory that contains ``article_shares``.
    """
    output = Output(spark, output_dir)
    table = UpsertTable(spark, output.path("strengths"), ["person_id", "content_id"])
    events = read_stream(spark, landing_dir, "article_events", files_per_batch)
    # Aggregate to user-article pairs before joining the catalogue, to reduce skew from popular articles.
    changes = event_strengths(
        to_interaction_columns(events), weights
    ).withColumnRenamed("rating", "strength")
    titles = read_titles(spark, catalogue_dir)

    def upsert_catalogue_matches(batch_df: DataFrame, batch_id: int) -> None:
        matched_df = batch_df.join(titles, "item", "left_semi")
        table.upsert(to_article_columns(matched_df.select(*batch_df.columns)), batch_id)

    unknown_events = events.where(~is_known_event(weights))
    run_streams(
        output,
        interval,
        strengths=foreach_batch_sink(changes, "update", upsert_catalogue_matches),
        quarantine=unknown_events.writeStream.format("parquet").option(
            "path", output.path("quarantine")
        ),
    )
    return table.read()


def follow_movie_rating_cells(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    scale: Scale = MOVIE_SCALE,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate streaming ratings and upsert the mean rating per user and movie into ``cells``."""
    output = Output(spark, output_dir)
    table = UpsertTable(spark, output.path("cells"), ["user_id", "movie_id"])
    ratings = valid_ratings(
        to_rating_columns(
            read_stream(spark, landing_dir, "movie_ratings", files_per_batch)
        ),
        scale,
    )
    mean_ratings = ratings.groupBy(*CELL).agg(
        F.avg("rating").alias("rating"), F.count("*").alias("n_ratings")
    )
    run_streams(
        output, interval, cells=upsert_sink(to_movie_columns(mean_ratings), table)
    )
    return table.read()


def follow_best_checkpoints(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Aggregate streaming training logs and upsert each run's progress and best epoch into ``runs``."""
    output = Output(spark, output_dir)
    table = UpsertTable(spark, output.path("runs"), ["run_name"])
    logs = read_stream(spark, landing_dir, "training_logs", files_per_batch)
    run_streams(
        output,
        interval,
        runs=upsert_sink(
            get_best_epochs(logs.select("run_name", "epoch_no", "val_accuracy")), table
        ),
    )
    return table.read()


def follow_rating_requests(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    ratings_dir: str,
    measure: str | Measure = "euclid_squared",
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Deduplicate streaming requests by ID and write one item-based prediction per request to ``answers``.

    The first run computes and stores ``cells`` and ``similarities`` from ``ratings_dir``; later runs reuse them.
    """
    output = Output(spark, output_dir)
    if not is_complete(spark, output.path("similarities")):
        stored_ratings = output.table("cells", read_cells(spark, ratings_dir))
        output.table(
            "similarities",
            neighbours(Profiles.of(stored_ratings, "item"), get_measure(measure)),
        )
    ratings = spark.read.parquet(output.path("cells"))
    similarities = spark.read.parquet(output.path("similarities"))
    table = UpsertTable(spark, output.path("answers"), ["request_id"])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            predictions = predict_from_item_table(
                ratings,
                similarities,
                materialize(batch_df),
                get_measure(measure).is_signed,
            )
            table.upsert(to_movie_columns(predictions), batch_id)

    requests = to_rating_columns(
        read_stream(spark, landing_dir, "rating_requests", files_per_batch)
    )
    deduplicated_requests = requests.select("request_id", *CELL).dropDuplicates(
        ["request_id"]
    )
    run_streams(
        output,
        interval,
        answers=foreach_batch_sink(deduplicated_requests, "append", score_batch),
    )
    return table.read()
