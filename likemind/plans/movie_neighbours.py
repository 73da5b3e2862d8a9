"""Similarity tables and neighbourhood-based recommendations for the movie ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.similarity import (
    COSINE,
    EUCLID,
    EUCLID_SQUARED,
    MSD,
    PEARSON,
    Measure,
    get_measure,
)
from likemind.operators.neighbour_lists import recommend_from_neighbours
from likemind.operators.neighbour_models import NeighbourModel
from likemind.operators.overlaps import Profiles, neighbours, similarities
from likemind.operators.recommendation import (
    Recommender,
    recommend,
    with_disjoint_profiles,
)
from likemind.operators.similarity_store import SimilarityStore
from likemind.plans.common import CELL, Targets, resolve_target_ids
from likemind.plans.movie_ratings import (
    MOVIE_SCALE,
    to_movie_columns,
    read_cells,
    read_ratings,
)
from likemind.session import run_concurrently
from likemind.sources.output import Output
from likemind.storage import fingerprint, materialize


def movie_user_based_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str | Measure = "pearson",
    n: int = 5,
    users: Targets = None,
) -> DataFrame:
    """Write ``recommendations``: each user's top ``n`` unseen movies, scored from similar users' ratings."""
    cells = materialize(read_cells(spark, data_dir))
    recommendations = recommend(
        cells,
        "user",
        get_measure(measure).rounded(),
        n,
        resolve_target_ids(spark, users),
    )
    return Output(spark, output_dir).table(
        "recommendations", to_movie_columns(recommendations)
    )


def movie_item_based_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    measure: str | Measure = "euclid_squared",
    n: int = 5,
    users: Targets = None,
    similarities_dir: str | None = None,
) -> DataFrame:
    """Write ``recommendations``: each user's top ``n`` unseen movies, scored from their ratings of similar movies.

    Also writes the movie ``similarities`` table. Pass its path as ``similarities_dir`` in a later run to avoid
    recomputing it.
    """
    output = Output(spark, output_dir)
    cells = materialize(read_cells(spark, data_dir))
    measure = get_measure(measure)
    targets = resolve_target_ids(spark, users)
    if similarities_dir is None:
        similarities_df = output.table(
            "similarities", neighbours(Profiles.of(cells, "item"), measure)
        )
    else:
        similarities_df = spark.read.parquet(similarities_dir)
    target_cells = (
        cells if targets is None else cells.join(targets, "user", "left_semi")
    )
    recommender = Recommender.item_based(
        target_cells, similarities_df, measure.is_signed
    )
    if measure.disjoint is None:
        return output.table("recommendations", to_movie_columns(recommender.top(n)))
    return output.table(
        "recommendations",
        to_movie_columns(
            with_disjoint_profiles(recommender, cells, "item", measure, n, targets)
        ),
    )


def movie_knn_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: NeighbourModel = NeighbourModel("user", "pearson"),
    n: int = 10,
    users: Targets = None,
) -> DataFrame:
    """Score unseen movies with k-NN, falling back to the mean, and write each user's top ``recommendations``."""
    targets = resolve_target_ids(spark, users)
    top_n = recommend_from_neighbours(
        model.fit(materialize(read_cells(spark, data_dir)), MOVIE_SCALE, targets),
        n,
        targets,
    )
    recommendations = top_n.withColumn(
        "n_neighbours", F.col("n_neighbours").cast("int")
    )
    return Output(spark, output_dir).table(
        "recommendations", to_movie_columns(recommendations)
    )


def movie_mean_centered_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str | Measure = "pearson",
    n: int = 10,
    users: Targets = None,
) -> DataFrame:
    """Recommend movies from similar users' mean-centred ratings; scores may fall outside the rating scale."""
    cells = materialize(read_cells(spark, data_dir))
    recommender = Recommender.mean_centred(
        cells, get_measure(measure).rounded(), users=resolve_target_ids(spark, users)
    )
    return to_movie_columns(recommender.top(n).drop("n_neighbours"))


def movie_recommendation_overlap(
    spark: SparkSession, data_dir: str, *, n: int = 20
) -> DataFrame:
    """Return the intersection of each user's user-based and item-based top ``n`` recommendations."""
    cells = materialize(read_cells(spark, data_dir))
    measures = {"user": PEARSON.rounded(), "item": EUCLID_SQUARED}

    def recommend_top_n(by: str) -> DataFrame:
        return recommend(cells, by, measures[by], n).select(
            *CELL, F.col("rank").alias(f"{by}_based_rank")
        )

    user_based, item_based = run_concurrently(spark, recommend_top_n, measures)
    return to_movie_columns(user_based.join(item_based, list(CELL)))


def movie_item_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five similarity measures for every pair of co-rated movies in a single pass."""
    measures = [
        measure.rounded() for measure in (PEARSON, COSINE, EUCLID, EUCLID_SQUARED, MSD)
    ]
    similarities_df = similarities(
        Profiles.of(materialize(read_cells(spark, data_dir)), "item"), measures
    )
    return similarities_df.withColumnsRenamed(
        {"subject": "movie_a", "other": "movie_b"}
    )


def movie_user_similarities(
    spark: SparkSession, data_dir: str, *, measure: str | Measure = "pearson"
) -> DataFrame:
    """Return each user's neighbours, excluding those with negative similarity."""
    similarities_df = neighbours(
        Profiles.of(materialize(read_cells(spark, data_dir)), "user"),
        get_measure(measure).rounded(),
    )
    return similarities_df.where("similarity >= 0").withColumnsRenamed(
        {"subject": "user_id", "other": "other_id"}
    )


def movie_user_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed Pearson correlation of every user pair for which it is defined, including self-pairs."""
    profiles = Profiles.of(materialize(read_cells(spark, data_dir)), "user")
    correlations = similarities(
        profiles, [PEARSON.rounded()], min_common=PEARSON.min_common
    ).dropna()
    return correlations.toDF("user_id", "other_id", "n_common", "correlation")


def merge_rating_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    delivery: int,
    measure: str | Measure = "euclid_squared",
) -> DataFrame:
    """Merge the batch of movie ratings in ``data_dir`` into the similarity store in ``output_dir``.

    ``delivery`` is an increasing batch id, and merging a batch is idempotent. Reusing a batch id for
    different ratings, or changing the measure, is rejected.
    """
    store = SimilarityStore(spark, output_dir, get_measure(measure))
    store.merge(read_ratings(spark, data_dir), delivery)
    return store.similarities().withColumnsRenamed(
        {"subject": "movie_a", "other": "movie_b"}
    )


def movie_similarity_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: str = "2024-12-01 00:00:00",
    measure: str | Measure = "euclid_squared",
) -> DataFrame:
    """Store the movie similarities as of ``cutoff``, merge the remaining ratings, and return the old and new values.

    The store path includes a fingerprint of the ratings and settings, so a rerun reuses it only if they are unchanged.
    """
    ratings = read_ratings(spark, data_dir)
    is_before_cutoff = F.col("rated_at") < F.lit(cutoff).cast("timestamp_ntz")
    measure = get_measure(measure)
    store_dir = Output(spark, output_dir).path(
        f"store-{fingerprint(ratings, cutoff, measure)}"
    )
    store = SimilarityStore(spark, store_dir, measure)
    store.merge(ratings.where(is_before_cutoff), delivery=0)
    store.merge(
        ratings.where(~is_before_cutoff | F.col("rated_at").isNull()), delivery=1
    )
    previous = store.similarities(before=1).selectExpr(
        "subject", "other", "similarity AS previous_similarity"
    )
    comparison = store.similarities().join(previous, ["subject", "other"], "left")
    return comparison.withColumnsRenamed({"subject": "movie_a", "other": "movie_b"})
