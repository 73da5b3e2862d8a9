"""Top-N recommendation of unseen items for a fitted k-NN model, using upper bounds to prune most candidates.

A user's candidates come from short lists, such as a typical neighbour's ratings, and from long lists shared across
users: those of a hot item's raters, of a user who rates everything, or of an item that is similar to everything.

* Candidates from short lists are aggregated over all neighbours. With at most ``k`` neighbours this gives the exact
  score. Otherwise it gives an upper bound, since the nearest ``k`` of ``m`` hold at least ``k / m`` of the weight.
* Long lists are never expanded per user. A weighted mean cannot exceed its largest value, so they bound the scores
  of their remaining items and are scanned only as far as :mod:`likemind.operators.top_lists` needs. Users with the
  same ratings on hot items share one list, whose bounds equal the exact scores from its ``k`` nearest neighbours.
* Items without any neighbour fall back to the mean. They come from an additional list shared by all users.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.numeric import round_score, weighted_mean
from likemind.operators.crowds import merge_crowds
from likemind.operators.matrix import unrated_pairs
from likemind.operators.neighbour_models import FittedNeighbours
from likemind.operators.ordering import top_per_group
from likemind.operators.overlaps import opposite_axis
from likemind.operators.recommendation import Recommender
from likemind.operators.top_lists import ScoreBoundLists
from likemind.storage import materialize

# Minimum number of users with identical ratings on long-list items for those lists to be merged.
_SHARING_USERS = 4

# List entries ``(list, item, value)`` and user-to-list assignments ``(user, list, base)``, before means are added.
Lists = tuple[DataFrame, DataFrame]


def recommend_from_neighbours(
    fitted: FittedNeighbours, n: int, users: DataFrame | None = None
) -> DataFrame:
    """Return the top ``n`` unseen items of each user with a rating, as ``(user, rank, item, score, n_neighbours)``.

    Scores match :meth:`FittedNeighbours.predict` rounded to nine decimals. Ties are broken by ascending item id.
    """
    model = fitted.model
    paths = (_UserPaths if fitted.model.by == "user" else _ItemPaths)(fitted, users)

    def score_pairs(pairs: DataFrame) -> DataFrame:
        rounded = round_score(F.col("prediction")).alias("score")
        return fitted.predict(pairs).select("user", "item", rounded, "n_neighbours")

    exceeds_k = F.col("n_neighbours") > model.k
    full_mean = F.expr("if(n_neighbours > 0, total / total_weight, NULL)")
    upper_bound = F.least(
        "highest",
        F.col("lowest")
        + (full_mean - F.col("lowest") + 1e-12) * F.col("n_neighbours") / model.k,
    )
    average = F.when(exceeds_k, upper_bound).otherwise(full_mean)
    candidates = (
        paths.recommender.sums_off_lists(paths.long_sources)
        .join(fitted.links, opposite_axis(model.by))
        .join(fitted.levels, model.by)
        .withColumn(
            "bound",
            round_score(
                model.estimate(average, F.col("level"), F.lit(None), fitted.scale)
            ),
        )
        .select(
            "user",
            "item",
            "bound",
            "n_neighbours",
            F.when(exceeds_k, F.col("item")).alias("crowded"),
        )
    )
    # Keep only each user's top n exact scores. Items with more than k neighbours get their own group, so all are kept.
    pruned = materialize(
        top_per_group(candidates, ["user", "crowded"], [F.desc("bound"), "item"], n)
    )
    scored = pruned.where(~exceeds_k).selectExpr(
        "user", "item", "bound AS score", "n_neighbours"
    )
    bounded = pruned.where(exceeds_k).select("user", "item", "bound")
    return paths.shared_lists().top(
        n, scored, bounded, paths.of_targets(fitted.seen), score_pairs
    )


@dataclass(frozen=True)
class _Paths:
    """Base class for generating each user's unseen candidate items.

    Subclasses provide ``recommender`` and ``long_lists``. The latter returns the lists whose items all have a
    neighbour, followed by the correction lists, whose items may have none.
    """

    fitted: FittedNeighbours
    users: DataFrame | None

    def of_targets(self, df: DataFrame, column: str = "user") -> DataFrame:
        return (
            df
            if self.users is None
            else df.join(self.users.toDF(column), column, "left_semi")
        )

    @property
    def has_crowds(self) -> bool:
        return self.fitted.crowd_similarities is not None

    @cached_property
    def long_sources(self) -> DataFrame:
        is_long = F.col("count") > self.fitted.profiles.hot_degree
        is_shared = F.isnull("source.other") if self.has_crowds else F.lit(False)
        return materialize(
            self.recommender.offers.groupBy("source")
            .count()
            .where(is_long | is_shared)
            .drop("count")
        )

    def shared_lists(self) -> ScoreBoundLists:
        fitted, model = self.fitted, self.fitted.model
        users, items = (
            (fitted.levels, fitted.links)
            if model.by == "user"
            else (fitted.links, fitted.levels)
        )
        entries = items.select(_list_key(), "item", self.unreached)
        user_lists = self.of_targets(users).select(
            "user", _list_key(), F.lit(0.0).alias("base")
        )
        if not self.long_sources.isEmpty():
            entries, user_lists = self.with_long_lists(entries, user_lists)
        if not model.means:
            return ScoreBoundLists(entries, user_lists)
        if model.by == "user":
            user_lists = user_lists.join(fitted.levels, "user").selectExpr(
                "user", "list", "base + level AS base"
            )
        else:
            entries = entries.join(fitted.levels, "item").selectExpr(
                "list", "item", "value + level AS value"
            )
        return ScoreBoundLists(entries, user_lists, fitted.scale)

    @property
    def unreached(self) -> Column:
        """The fallback ``value`` for an item without neighbours."""
        return (
            F.lit(0.0 if self.fitted.model.means else self.fitted.mean)
            .cast("double")
            .alias("value")
        )

    def with_long_lists(
        self, catalogue: DataFrame, catalogue_users: DataFrame
    ) -> Lists:
        """Combine the long lists with the fallback lists for items without neighbours.

        If one of a user's lists covers most of the catalogue, their fallback list holds only the remaining items.
        """
        neighbour_lists, correction_lists = self.long_lists()
        entries, user_lists = (
            materialize(df) for df in _normalise_list_columns(neighbour_lists)
        )
        dense_lists = materialize(
            entries.groupBy("list")
            .count()
            .where(2 * F.col("count") > catalogue.count())
        )
        list_items = entries.union(catalogue).selectExpr("list AS user", "item")
        complements = unrated_pairs(
            list_items, dense_lists.selectExpr("list AS user")
        ).toDF("list", "item")
        longest = (
            user_lists.join(dense_lists, "list")
            .groupBy("user")
            .agg(F.max_by(_list_key("list"), "count").alias("rest"))
        )
        fallback_users = catalogue_users.join(longest, "user", "left").selectExpr(
            "user", "nvl(rest, list)", "base"
        )
        fallback_lists = (
            catalogue.union(
                complements.select(_list_key("list"), "item", self.unreached)
            ),
            fallback_users,
        )
        return _normalise_list_columns(
            [(entries, user_lists), fallback_lists, *correction_lists]
        )

    def corrections(self, value: Column, base: Column) -> list[Lists]:
        """Return direct neighbours' long lists, which correct group weights and may leave an item no neighbours."""
        sources, offers = (
            df.where("source.other IS NOT NULL") for df in self.long_parts()
        )
        offers = (
            offers.join(self.fitted.links, "item")
            if self.fitted.model.by == "user"
            else offers
        )
        bounds = (_list_key("source"), value, base), (
            _list_key("source.other"),
            self.unreached,
            F.lit(0.0),
        )
        return [
            (offers.select(key, "item", value), sources.select("user", key, base))
            for key, value, base in bounds
        ]

    def long_parts(self) -> Iterator[DataFrame]:
        """Return the recommender's ``sources`` and ``offers``, filtered to the long lists."""
        tables = self.recommender.sources, self.recommender.offers
        return (
            table.join(self.long_sources, "source", "left_semi") for table in tables
        )

    def with_given(self, ratings: DataFrame) -> DataFrame:
        """Add a ``given`` column with the weight derived from the anchor ratings ``x`` and ``y`` alone."""
        weights = self.fitted.crowd_similarities.withColumnRenamed(
            "similarity", "given"
        )
        return ratings.join(weights, ["anchor", "x", "y"], "left").fillna(0.0, "given")

    def nearest_means(self, neighbours: DataFrame) -> DataFrame:
        """Aggregate ``(list, item, other, weight, value)`` rows to the weighted mean of each entry's ``k`` nearest."""
        nearest = top_per_group(
            neighbours,
            ["list", "item"],
            [F.desc("weight"), "other"],
            self.fitted.model.k,
        )
        return nearest.groupBy("list", "item").agg(
            weighted_mean(F.col("value"), F.col("weight"), signed=False)
        )


class _UserPaths(_Paths):
    @cached_property
    def recommender(self) -> Recommender:
        fitted = self.fitted
        direct = self.of_targets(self.fitted.similarities, "subject")
        if not self.has_crowds:
            return Recommender.from_similar_users(fitted.profiles, direct)
        subjects = None if self.users is None else self.users.toDF("subject")
        return Recommender(
            *merge_crowds(fitted.profiles, direct, self.with_given, subjects),
            fitted.seen,
        )

    def long_lists(self) -> tuple[list[Lists], list[Lists]]:
        fitted, (sources, offers) = self.fitted, self.long_parts()
        user_cols = "user", _list_key("source"), F.lit(0.0)
        if not self.has_crowds:
            return [
                (
                    offers.select(_list_key("source"), "item", "value"),
                    sources.select(*user_cols),
                )
            ], []
        members = fitted.profiles.cells.where("anchor IS NOT NULL").selectExpr(
            "subject AS other", "link AS item", "value", "anchor", "anchor_ratings AS y"
        )
        user_groups = self.long_sources.select(
            _list_key("source"), "source.anchor", "source.x"
        )
        weights = user_groups.join(
            fitted.crowd_similarities.withColumnRenamed("similarity", "weight"),
            ["anchor", "x"],
        )
        top_members = top_per_group(
            members, ["item", "anchor", "y"], ["other"], fitted.model.k
        )
        group_entries = self.nearest_means(
            top_members.join(materialize(weights), ["anchor", "y"])
        )
        # A direct neighbour can displace group members from the k nearest, so its own value is not an upper bound.
        correction_lists = self.corrections(F.col("highest"), F.lit(0.0))
        return [
            (group_entries, sources.where("source.other IS NULL").select(*user_cols))
        ], correction_lists


class _ItemPaths(_Paths):
    @cached_property
    def recommender(self) -> Recommender:
        """The item-based recommender.

        With neighbour groups, a rated item contributes its group's list plus corrections for its direct neighbours.
        """
        fitted = self.fitted
        cells = self.of_targets(
            fitted.profiles.cells.selectExpr(
                "link AS user", "subject AS item", "value AS rating"
            )
        )
        similarities = fitted.similarities.selectExpr(
            "other AS subject", "subject AS other", "similarity"
        )
        direct = Recommender.item_based(cells, similarities, signed=False)
        if not self.has_crowds:
            return direct
        anchors = materialize(fitted.profiles.anchors)
        rated = anchors.toDF("source", "anchor", "y")
        candidates = anchors.toDF("item", "anchor", "x")
        pairs = self.with_given(
            direct.offers.join(rated, "source", "left").join(
                candidates, ["item", "anchor"], "left"
            )
        )
        direct_offers = pairs.where("weight != given").selectExpr(
            "source",
            "item",
            "weight - given AS weight",
            "int(weight > 0) - int(given > 0) AS size",
        )
        group_offers = candidates.join(
            fitted.crowd_similarities, ["anchor", "x"]
        ).selectExpr("anchor", "y", "item", "similarity AS weight", "1 AS size")

        def union_with_source_key(
            direct_df: DataFrame, group_df: DataFrame
        ) -> DataFrame:
            source_key = F.struct(F.col("source").alias("other"), "anchor", "y")
            combined = direct_df.unionByName(group_df, allowMissingColumns=True)
            return materialize(
                combined.withColumn("source", source_key).drop("anchor", "y")
            )

        sources = union_with_source_key(
            direct.sources, direct.sources.join(rated, "source").drop("source")
        )
        return Recommender(
            sources,
            union_with_source_key(direct_offers, group_offers).withColumn(
                "value", F.lit(0)
            ),
            direct.seen,
        )

    def long_lists(self) -> tuple[list[Lists], list[Lists]]:
        sources, offers = self.long_parts()
        entry_cols = (_list_key("source"), "item", F.lit(0.0))
        user_cols = ("user", _list_key("source"), "base")
        if self.has_crowds:
            sources, offers = (
                df.where("source.other IS NULL") for df in (sources, offers)
            )
            return [
                (offers.select(*entry_cols), sources.select(*user_cols))
            ], self.corrections(F.lit(0.0), F.col("base"))
        pattern = F.sort_array(F.collect_list(F.struct("source", "base"))).alias(
            "pattern"
        )
        patterns = materialize(sources.groupBy("user").agg(pattern))
        frequent = (
            patterns.where("size(pattern) > 1")
            .groupBy("pattern")
            .count()
            .where(f"count >= {_SHARING_USERS}")
        )
        frequent = materialize(frequent)
        paths = frequent.select(_list_key("pattern"), F.inline("pattern")).join(
            offers, "source"
        )
        merged = self.nearest_means(
            paths.selectExpr(
                "list", "item", "source AS other", "weight", "base AS value"
            )
        )
        matched, unmatched = (
            patterns.join(frequent, "pattern", how)
            for how in ("left_semi", "left_anti")
        )
        return [
            (merged, matched.select("user", _list_key("pattern"), F.lit(0.0))),
            (
                offers.select(*entry_cols),
                unmatched.select("user", F.inline("pattern")).select(*user_cols),
            ),
        ], []


def _normalise_list_columns(lists: list[Lists]) -> Lists:
    entries, user_lists = (reduce(DataFrame.union, dfs) for dfs in zip(*lists))
    return entries.toDF("list", "item", "value"), user_lists.toDF(
        "user", "list", "base"
    )


def _list_key(*columns: str) -> Column:
    """Hash the columns into a list id. A hash collision only means more entries to scan for the affected users."""
    return F.xxhash64(F.to_json(F.struct(F.lit(0), *columns))).alias("list")
