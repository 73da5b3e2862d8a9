"""Jobs for the clickstream and catalogue of an article-sharing site."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.operators.factor_model import similar_items
from likemind.operators.factorization import IMPLICIT_SETTINGS, Settings, fit_implicit
from likemind.operators.interactions import (
    CONFIDENCE_PER_STRENGTH,
    EVENT_WEIGHTS,
    approximate_profile,
    earliest_title,
    event_strengths,
    is_known_event,
    matched_type_counts,
    filter_valid_events,
)
from likemind.operators.matrix import index_axes, sparse_row_chunks, sparse_rows
from likemind.operators.ordering import top_per_group, with_position
from likemind.operators.rating_metrics import with_percentile
from likemind.operators.splits import TestSize, split_train_test
from likemind.plans.common import (
    CELL,
    Targets,
    load_or_fit_implicit_model,
    split_cells,
    resolve_target_ids,
)
from likemind.session import run_concurrently
from likemind.sources.delimited import read_csv, write_csv
from likemind.sources.output import Output
from likemind.sources.tables import SCHEMAS, read_table
from likemind.storage import materialize

SHARED = "CONTENT SHARED"

_SPARSE_ROW = ["axis", "row_index", "raw_id"]


def to_interaction_columns(df: DataFrame) -> DataFrame:
    """Rename the ID columns of an article table to ``user`` and ``item``, as the operators expect."""
    return df.withColumnsRenamed({"person_id": "user", "content_id": "item"})


def to_article_columns(result: DataFrame) -> DataFrame:
    """Rename the ID and index columns to match the article schema (``person_id``, ``content_id``, etc.)."""
    id_columns = {"user": "person_id", "item": "content_id", "similar": "similar_id"}
    return result.withColumnsRenamed(
        {**id_columns, "user_index": "person_index", "item_index": "content_index"}
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all clickstream events."""
    return to_interaction_columns(read_table(spark, data_dir, "article_events"))


def read_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read share events from the catalogue log, ignoring removal events."""
    return to_interaction_columns(read_table(spark, data_dir, "article_shares")).where(
        F.col("event_type") == SHARED
    )


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(item, title)`` with the earliest title of each shared article, excluding untitled articles."""
    titled_shares = read_shares(spark, data_dir).where(F.col("title").isNotNull())
    return materialize(
        titled_shares.groupBy("item").agg(earliest_title().alias("title"))
    )


def read_strengths(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = EVENT_WEIGHTS
) -> DataFrame:
    """Return the implicit ``rating`` and ``title`` for each person-article pair, excluding untitled articles."""
    strengths = event_strengths(read_events(spark, data_dir), weights)
    return strengths.join(read_titles(spark, data_dir), "item").select(
        *CELL, "rating", "title"
    )


def load_catalogue_files(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load article CSV files with multi-line text into a ``catalogue`` with one row per shared article.

    All author information is dropped.
    """
    raw_df = read_csv(spark, csv_dir, SCHEMAS["article_shares"], multi_line=True)
    catalogue = (
        raw_df.where(F.col("event_type") == SHARED)
        .groupBy("content_id", "title")
        .agg(
            F.min("event_time").alias("event_time"),
            F.count("*").alias("n"),
            F.max(F.length("body_text")).alias("chars"),
        )
        .groupBy("content_id")
        .agg(
            earliest_title().alias("title"),
            F.sum("n").alias("n_shares"),
            F.count("title").alias("n_titles"),
            F.max("chars").alias("body_chars"),
        )
    )
    return Output(spark, output_dir).table("catalogue", catalogue)


def article_catalogue_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalogue log as ``csv`` files and load those into a catalogue with one title per article."""
    output = Output(spark, output_dir)
    write_csv(read_table(spark, data_dir, "article_shares"), output.path("csv"))
    return load_catalogue_files(spark, output.path("csv"), output.folder)


def article_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank event types, including unknown ones, by row count after joining events to shares."""
    counts = matched_type_counts(
        read_events(spark, data_dir), read_shares(spark, data_dir)
    )
    ranked = with_position(counts, [F.desc("n_rows"), "event_type"])
    return ranked.selectExpr("event_type", "n_rows", "int(position + 1) AS rank")


def approx_interaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size and sparsity of the person-by-article matrix in one scan, per event type and overall."""
    estimates = approximate_profile(filter_valid_events(read_events(spark, data_dir)))
    return estimates.withColumnsRenamed(
        {"n_users": "n_persons", "n_items": "n_articles"}
    )


def article_id_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode IDs as zero-based indices, write ``person_map`` and ``article_map``, and return the indexed pairs."""
    events = read_events(spark, data_dir).dropna(subset=CELL)
    pairs = materialize(events.groupBy(*CELL).agg(F.count("*").alias("n_events")))
    persons, articles = index_axes(pairs)
    Output(spark, output_dir).tables(
        person_map=to_article_columns(persons), article_map=to_article_columns(articles)
    )
    encoded = pairs.join(persons, "user").join(articles, "item")
    return to_article_columns(
        encoded.select(*CELL, "user_index", "item_index", "n_events")
    )


def article_implicit_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
) -> DataFrame:
    """Write ``ratings`` with a rating and confidence per person, article and title.

    Events of an unknown type are written to ``quarantine``.
    """
    titles = materialize(
        read_shares(spark, data_dir).select("item", "title").dropna().distinct()
    )
    rating = F.col("rating").cast("double")
    ratings = (
        event_strengths(read_events(spark, data_dir), weights)
        .join(titles, "item")
        .select(*CELL, "title", rating, (alpha * rating).alias("confidence"))
    )
    unknown_events = _read_unknown_events(spark, data_dir, weights)
    return Output(spark, output_dir).tables(
        ratings=to_article_columns(ratings), quarantine=unknown_events
    )[0]


def article_top_history(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return each person's top ``n`` articles by interaction strength, for comparison with their recommendations."""
    top_articles = top_per_group(
        read_strengths(spark, data_dir), ["user"], [F.desc("rating"), "item"], n
    )
    return to_article_columns(
        top_articles.selectExpr("user", "rank", "item", "title", "rating AS strength")
    )


def article_sparse_row_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the implicit rating matrix by person and by article, splitting sparse rows into bounded-size chunks."""
    strengths = materialize(read_strengths(spark, data_dir).drop("title"))
    persons, articles = index_axes(strengths)
    entries = (
        strengths.join(persons, "user")
        .join(articles, "item")
        .selectExpr(
            "stack(2, 'person', user_index, user, item_index, 'article', item_index, item, user_index)"
            " AS (axis, row_index, raw_id, index)",
            "rating AS value",
        )
    )
    return sparse_row_chunks(entries, _SPARSE_ROW)


def article_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the implicit rating matrix as one complete sparse row per person and one per article."""
    return sparse_rows(
        article_sparse_row_chunks(spark, data_dir), _SPARSE_ROW
    ).withColumnRenamed("values", "strengths")


def article_implicit_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
    n: int = 10,
    persons: Targets = None,
) -> DataFrame:
    """Fit and save an implicit ``model``, and write the top unseen articles with their titles to ``recommendations``.

    A saved model is reused if it was trained on the same interactions and settings.
    """
    output = Output(spark, output_dir)
    strengths, titles = _load_validated_strengths(spark, data_dir, weights, output)
    top_n = load_or_fit_implicit_model(strengths, settings, alpha, output).recommend(
        strengths, n, resolve_target_ids(spark, persons)
    )
    recommendations = top_n.join(titles, "item").select(
        "user", "rank", "item", "title", "score"
    )
    return output.table("recommendations", to_article_columns(recommendations))


def article_implicit_similar_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    weights: Mapping[str, float] = EVENT_WEIGHTS,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
    n: int = 10,
    articles: Targets = None,
) -> DataFrame:
    """Fit and save an implicit ``model``, and write each article's nearest neighbours to ``similar_articles``.

    Each article ranks first in its own list.
    """
    output = Output(spark, output_dir)
    strengths, titles = _load_validated_strengths(spark, data_dir, weights, output)
    model = load_or_fit_implicit_model(strengths, settings, alpha, output)
    neighbours = similar_items(
        model.items, n, resolve_target_ids(spark, articles, "item"), itself_first=True
    )
    with_titles = neighbours.join(
        titles.withColumnRenamed("item", "similar"), "similar"
    )
    similar_articles = with_titles.select(
        "item", "rank", "similar", "title", "similarity"
    )
    return output.table("similar_articles", to_article_columns(similar_articles))


def article_implicit_holdout_ranks(
    spark: SparkSession,
    data_dir: str,
    *,
    test_size: TestSize = 0.1,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
) -> DataFrame:
    """Evaluate the implicit model by ranking held-out interactions among each person's unseen articles."""
    train, test = split_train_test(
        split_cells(
            read_strengths(spark, data_dir).drop("title"), test_size, settings.seed
        )
    )
    model = fit_implicit(train, settings, alpha).save(Output(spark).path("model"))
    return to_article_columns(with_percentile(model.ranks(test, train)))


def _read_unknown_events(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float]
) -> DataFrame:
    return read_table(spark, data_dir, "article_events").where(~is_known_event(weights))


def _load_validated_strengths(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float], output: Output
) -> tuple[DataFrame, DataFrame]:
    """Return materialized strengths and titles, concurrently writing events of an unknown type to ``quarantine``."""

    def materialize_inputs() -> tuple[DataFrame, DataFrame]:
        titles = read_titles(spark, data_dir)
        strengths = event_strengths(read_events(spark, data_dir), weights).join(
            titles, "item", "left_semi"
        )
        return materialize(strengths.select(*CELL, "rating")), titles

    steps = (
        materialize_inputs,
        lambda: output.table(
            "quarantine", _read_unknown_events(spark, data_dir, weights)
        ),
    )
    return run_concurrently(spark, lambda step: step(), steps)[0]
