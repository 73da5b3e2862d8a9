"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from likemind.sources.delimited import read_csv
from likemind.sources.lines import read_lines
from likemind.storage import exists

SCHEMAS = {
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz",
    "rating_requests": "request_id bigint, user_id bigint, movie_id bigint, requested_at timestamp_ntz",
    "joke_rating_lines": "line_no bigint, raw_line string",
    "book_rating_lines": "line_no bigint, raw_line binary",
    "article_events": (
        "content_id bigint, person_id bigint, event_type string, event_time timestamp_ntz, "
        "user_agent string, user_region string, user_country string"
    ),
    "article_shares": (
        "content_id bigint, event_type string, event_time timestamp_ntz, title string, body_text string, "
        "author_user_agent string, author_region string, author_country string"
    ),
    "saved_factors": "entity_id bigint, entity_kind string, bias float, factors array<float>",
    "screenings": (
        "screening_id bigint, pregnancies int, glucose int, blood_pressure int, skin_thickness int, "
        "insulin int, bmi double, pedigree double, age int, outcome int"
    ),
    "scored_cases": (
        "case_id bigint, model_name string, split_name string, true_class int, probabilities array<double>"
    ),
    "training_logs": (
        "run_name string, epoch_no int, loss double, accuracy double, val_loss double, val_accuracy double"
    ),
    "labelled_images": (
        "image_id bigint, split_name string, height int, width int, channels int, "
        "pixels array<smallint>, class_id bigint"
    ),
    "image_classes": "class_id bigint, class_name string, bias float, weights array<float>",
}
_FREE_TEXT_TABLES = {"article_shares"}
_LINE_TYPES = {"joke_rating_lines": "string", "book_rating_lines": "binary"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    If it does not exist, fall back to ``<name>.txt`` for raw line tables or ``<name>.csv`` for flat tables.
    """
    base_path = f"{data_dir}/{name}"
    if not exists(spark, f"{base_path}.parquet"):
        if name in _LINE_TYPES and exists(spark, f"{base_path}.txt"):
            return read_lines(spark, f"{base_path}.txt", _LINE_TYPES[name])
        if exists(spark, f"{base_path}.csv"):
            return read_csv(
                spark,
                f"{base_path}.csv",
                SCHEMAS[name],
                multi_line=name in _FREE_TEXT_TABLES,
            )
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")


def read_stream(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)
