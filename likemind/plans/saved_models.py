"""Serve and evaluate pretrained factor models stored in the ``saved_factors`` table.

Jobs given an ``index_dir`` persist their vector index there. Later runs reuse the index as long as the table's files
are unchanged.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.numeric import is_finite, round_score
from likemind.functions.vectors import is_finite_vector
from likemind.operators.factor_model import FactorModel, similar_items
from likemind.operators.factorization import IMPLICIT_SETTINGS, Settings, fold_in_users
from likemind.operators.interactions import CONFIDENCE_PER_STRENGTH, EVENT_WEIGHTS
from likemind.operators.rating_metrics import error_summary, precision_recall_at_k
from likemind.plans.articles import (
    to_article_columns,
    read_events,
    read_strengths,
    read_titles,
)
from likemind.plans.common import CELL, Targets, union_variants, resolve_target_ids
from likemind.plans.movie_ratings import (
    MOVIE_SCALE,
    to_movie_columns,
    read_cells,
    read_ratings,
)
from likemind.plans.movie_requests import read_requests
from likemind.sources.output import Output
from likemind.sources.tables import read_table
from likemind.storage import materialize

MOVIE_MEAN = 3.5
MOVIE_FACTORS = 50
ARTICLE_FACTORS = 20


def read_movie_model(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> FactorModel:
    """Load the biased user-movie factor model, dropping rows with an invalid bias or vector."""

    def read_factors(kind: str, axis: str) -> DataFrame:
        return _read_vectors(spark, data_dir, kind, axis, MOVIE_FACTORS).where(
            is_finite(F.col("bias"))
        )

    model = FactorModel(
        read_factors("user", "user"),
        read_factors("movie", "item"),
        MOVIE_MEAN,
        MOVIE_SCALE,
    )
    return model.indexed(index_dir and f"{index_dir}/movie_model")


def read_article_model(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> FactorModel:
    """Load the implicit-feedback person-article model, dropping rows with an invalid vector."""

    def read_factors(kind: str, axis: str) -> DataFrame:
        return _read_vectors(spark, data_dir, kind, axis, ARTICLE_FACTORS).drop("bias")

    model = FactorModel(read_factors("person", "user"), read_factors("article", "item"))
    return model.indexed(index_dir and f"{index_dir}/article_model")


def request_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested pair, using only the available mean and bias terms if the user or movie is unknown."""
    return to_movie_columns(
        read_movie_model(spark, data_dir).score(read_requests(spark, data_dir))
    )


def saved_movie_top_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    users: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Return one row per user with arrays of their top ``n`` unrated movies and scores, for a serving store."""
    model = read_movie_model(spark, data_dir, index_dir)
    targets_df = resolve_target_ids(spark, users)
    users_df = (
        model.users
        if targets_df is None
        else model.users.join(targets_df, "user", "left_semi")
    )
    recommendations_df = (
        model.recommend(read_ratings(spark, data_dir), n, targets_df)
        .unionByName(users_df.select("user"), allowMissingColumns=True)
        .groupBy("user")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.when(F.col("rank") > 0, F.struct("rank", "item", "score"))
                )
            ).alias("best")
        )
    )
    return recommendations_df.selectExpr(
        "user AS user_id", "best.item AS movie_ids", "best.score AS scores"
    )


def movie_precision_recall_at_k(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    threshold: float = 3.5,
) -> DataFrame:
    """Compute precision and recall at ``k`` over each user's rated movies, and write the averages to ``means``."""
    output = Output(spark, output_dir)
    predictions_df = read_movie_model(spark, data_dir).predict(
        read_cells(spark, data_dir)
    )
    rounded_df = predictions_df.withColumn(
        "prediction", round_score(F.col("prediction"))
    )
    per_user_df = output.table(
        "per_user", to_movie_columns(precision_recall_at_k(rounded_df, k, threshold))
    )
    output.table(
        "means",
        per_user_df.agg(
            F.avg("precision").alias("precision"), F.avg("recall").alias("recall")
        ),
    )
    return per_user_df


def request_movie_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = 10,
    movies: Targets = None,
) -> DataFrame:
    """Find the most similar movies and top new viewers for ``movies`` (default: the movies in the requests).

    The first run writes an ``index``, which later runs with the same output directory reuse.
    """
    targets_df = (
        read_requests(spark, data_dir).select("item")
        if movies is None
        else resolve_target_ids(spark, movies, "item")
    )
    model = read_movie_model(spark, data_dir, Output(spark, output_dir).path("index"))
    return to_movie_columns(
        look_up_items(model, read_ratings(spark, data_dir), targets_df, n)
    )


def model_item_lookups(
    spark: SparkSession,
    model_dir: str,
    *,
    seen_dir: str,
    items: Targets,
    n: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Find similar items and new users for ``items`` in any saved ``model``, given the seen (user, item) pairs.

    The first run saves an ``index`` alongside the model, or in ``index_dir`` if set.
    """
    model = FactorModel.load(spark, model_dir).indexed(
        index_dir or f"{model_dir}/index"
    )
    seen_df = spark.read.parquet(seen_dir)
    targets_df = resolve_target_ids(
        spark, items, "item", dict(model.items.dtypes)["item"]
    )
    return look_up_items(
        model, seen_df.select(seen_df[0], seen_df[1]).toDF(*CELL), targets_df, n
    )


def look_up_items(
    model: FactorModel, seen_df: DataFrame, targets_df: DataFrame, n: int
) -> DataFrame:
    """Return the ``similar`` (cosine similarity) and ``audience`` (unclipped score) lists for each target item.

    The columns are ``(item, list_name, rank, other_id, score)``. Zero vectors are excluded from the similarity search,
    both as queries and as candidates. If the user and item ID types differ, ``other_id`` is cast to string.
    """
    id_types_match = (
        model.users.schema["user"].dataType == model.items.schema["item"].dataType
    )

    def to_lookup_schema(df: DataFrame) -> DataFrame:
        other_id = df[2] if id_types_match else df[2].cast("string")
        return df.select(
            "item", "rank", other_id.alias("other_id"), df[3].alias("score")
        )

    builders = {
        "similar": lambda: to_lookup_schema(
            similar_items(
                _get_nonzero_item_vectors(model), n, targets_df, indexes=model.indexes
            )
        ),
        "audience": lambda: to_lookup_schema(
            replace(model, scale=None).audiences(seen_df, n, targets_df)
        ),
    }
    return union_variants(seen_df.sparkSession, "list_name", builders).select(
        "item", "list_name", "rank", "other_id", "score"
    )


def saved_similar_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    articles: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Find each article's exact nearest neighbours by cosine similarity, including the article itself."""
    return approx_similar_articles(
        spark, data_dir, n=n, recall=1.0, articles=articles, index_dir=index_dir
    )


def approx_similar_articles(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    recall: float = 0.99,
    articles: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Find each article's approximate nearest neighbours at the target ``recall``, scanning only a small subset."""
    model = read_article_model(spark, data_dir, index_dir)
    targets_df = resolve_target_ids(spark, articles, "item")
    return to_article_columns(
        similar_items(
            _get_nonzero_item_vectors(model),
            n,
            targets_df,
            recall=recall,
            indexes=model.indexes,
        )
    )


def saved_article_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    persons: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Recommend the top ``n`` articles each person has not interacted with, including their titles."""
    model = read_article_model(spark, data_dir, index_dir)
    recommendations_df = model.recommend(
        read_events(spark, data_dir), n, resolve_target_ids(spark, persons)
    )
    with_titles_df = recommendations_df.join(
        read_titles(spark, data_dir), "item", "left"
    )
    return to_article_columns(
        with_titles_df.select("user", "rank", "item", "title", "score")
    )


def approx_article_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    recall: float = 0.97,
    persons: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """Recommend the approximate top ``n`` unseen articles at the target ``recall``, without scoring most pairs."""
    model = read_article_model(spark, data_dir, index_dir)
    return to_article_columns(
        model.recommend(
            read_events(spark, data_dir), n, resolve_target_ids(spark, persons), recall
        )
    )


def saved_article_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    n: int = 10,
    articles: Targets = None,
    index_dir: str | None = None,
) -> DataFrame:
    """For each article, find the top ``n`` persons who have not interacted with it."""
    model = read_article_model(spark, data_dir, index_dir)
    return to_article_columns(
        model.audiences(
            read_events(spark, data_dir), n, resolve_target_ids(spark, articles, "item")
        )
    )


def saved_person_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
) -> DataFrame:
    """Fold in every person in the click log, new or existing, holding the saved article factors fixed.

    Upserts those persons' factors and writes the full model to ``saved_factors``. All other rows are unchanged.
    """
    model = read_article_model(spark, data_dir)
    user_factors_df = fold_in_users(
        read_strengths(spark, data_dir, weights), model.items, settings, alpha
    )
    flagged_df = user_factors_df.join(
        model.users.selectExpr("user", "true AS was_saved"), "user", "left"
    )
    refreshed_df = materialize(
        flagged_df.selectExpr(
            "user AS person_id",
            "n_items AS n_articles",
            "was_saved IS NULL AS is_new",
            "factors",
        )
    )
    existing_df = read_table(spark, data_dir, "saved_factors")
    updates_df = refreshed_df.selectExpr(
        "person_id AS entity_id",
        "'person' AS entity_kind",
        "float(NULL) AS bias",
        "factors",
    )
    unchanged_df = existing_df.join(
        updates_df, ["entity_id", "entity_kind"], "left_anti"
    )
    cast_updates_df = updates_df.withColumn(
        "factors", F.col("factors").cast("array<float>")
    )
    Output(spark, output_dir).table(
        "saved_factors", unchanged_df.unionByName(cast_updates_df)
    )
    return refreshed_df


def saved_article_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the absolute prediction error for each implicit rating, and write a summary to ``errors``."""
    output = Output(spark, output_dir)
    score = F.when(F.col("user_known") & F.col("item_known"), F.col("raw_score"))
    scored_df = read_article_model(spark, data_dir).score(
        read_strengths(spark, data_dir)
    )
    errors_df = scored_df.select(
        *CELL,
        F.col("rating").alias("strength"),
        round_score(score).alias("prediction"),
        round_score(F.abs(score - F.col("rating"))).alias("abs_error"),
    )
    pairs_df = output.table("pairs", to_article_columns(errors_df))
    output.table(
        "errors", error_summary(pairs_df.withColumnRenamed("strength", "rating"))
    )
    return pairs_df


def _read_vectors(
    spark: SparkSession, data_dir: str, kind: str, axis: str, size: int
) -> DataFrame:
    factors_df = read_table(spark, data_dir, "saved_factors").where(
        F.col("entity_kind") == kind
    )
    return factors_df.where(is_finite_vector("factors", size)).select(
        F.col("entity_id").alias(axis), "bias", "factors"
    )


def _get_nonzero_item_vectors(model: FactorModel) -> DataFrame:
    return model.items.where(F.exists("factors", lambda value: value != 0))
