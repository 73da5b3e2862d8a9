"""Recommendations from rating files with arbitrary string user and item ids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import is_finite
from likemind.functions.similarity import Measure, get_measure
from likemind.operators.ordering import index_ids
from likemind.operators.ratings import mean_cells
from likemind.operators.recommendation import recommend
from likemind.plans import books
from likemind.plans.common import CELL, Targets, union_variants, resolve_target_ids
from likemind.session import run_concurrently
from likemind.sources.delimited import read_csv, write_csv
from likemind.sources.output import Output
from likemind.storage import materialize


def recommend_from_rating_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    *,
    user_measure: str | Measure = "pearson",
    item_measure: str | Measure = "euclid_squared",
    n: int = 10,
    users: Targets = None,
) -> DataFrame:
    """Write user-based and item-based ``recommendations`` from CSV files of user, item and rating.

    The first three columns are read by position. Ids are kept verbatim, so case, whitespace and leading zeros
    are significant. Rows with a null id or a null or non-finite rating are dropped.
    """
    ratings = read_csv(
        spark, csv_dir, "user string, item string, rating double", multi_line=True
    )
    string_id_cells = materialize(
        mean_cells(ratings.dropna().where(is_finite(F.col("rating"))))
    )
    # Encode ids as integers, since they are shuffled with every pair. Indices follow string order to preserve tie-breaks.
    user_lookup, item_lookup = run_concurrently(
        spark, partial(_numbered, string_id_cells), CELL
    )
    string_id_cells = string_id_cells.withColumnsRenamed(
        {"user": "user_name", "item": "item_name"}
    )
    cells = materialize(
        string_id_cells.join(user_lookup, "user_name")
        .join(item_lookup, "item_name")
        .select(*CELL, "rating")
    )
    measures = {
        "user": get_measure(user_measure).rounded(),
        "item": get_measure(item_measure),
    }
    targets = resolve_target_ids(spark, users, id_type="string")
    if targets is not None:
        targets = materialize(
            user_lookup.join(
                targets.toDF("user_name"), "user_name", "left_semi"
            ).select("user")
        )
    methods = {
        f"{by}_based": partial(recommend, cells, by, measure, n, targets)
        for by, measure in measures.items()
    }
    top_n = (
        union_variants(spark, "method", methods)
        .join(user_lookup, "user")
        .join(item_lookup, "item")
    )
    recommendations = top_n.select("method", "user_name", "rank", "item_name", "score")
    return Output(spark, output_dir).table("recommendations", recommendations)


def text_id_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the explicit book ratings as ``csv`` files and generate recommendations from them using string ids."""
    output = Output(spark, output_dir)
    ratings = books.read_ratings(spark, data_dir).selectExpr(
        "user AS user_name", "item AS item_name", "rating"
    )
    write_csv(ratings, output.path("csv"))
    return recommend_from_rating_files(spark, output.path("csv"), output.folder)


def _numbered(cells: DataFrame, axis: str) -> DataFrame:
    """Build a ``(<axis>_name, <axis>)`` lookup table mapping each string id to its index in sort order."""
    return materialize(index_ids(cells, axis).toDF(f"{axis}_name", axis))
