"""Score and rank the items a user has not rated, using neighbourhood collaborative filtering.

User-based and item-based scoring are both a product of two sparse tables. ``sources`` maps each user to similar
users or rated items, and ``offers`` maps each source to candidate items (its ratings, or its similar items).
"""

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.functions.numeric import has_weight, round_score
from likemind.functions.path_sums import sum_paths
from likemind.functions.similarity import AnyMeasure, Measure
from likemind.operators.communities import (
    find_communities,
    compute_community_ranges,
    with_partition_id,
)
from likemind.operators.crowds import sources_and_offers
from likemind.operators.ordering import top_per_group, with_position
from likemind.operators.overlaps import (
    HOT_DEGREE,
    MAX_ANCHORS,
    PACKED_ROWS,
    SUMMED_ROWS,
    Profiles,
    neighbours,
)
from likemind.operators.prediction import predict
from likemind.session import run_concurrently, parallelism, spread
from likemind.storage import materialize

LONG_LIST = 4_096
_FEW_OFFERS = 1_000_000
# Long lists with at most this many offers in total are broadcast and looked up while aggregating the other paths.
_LOOKED_UP_OFFERS = 3_000_000
_SOURCE_FIELDS = ("trust", "base", "counts")
_SUMS = "total double, total_weight double, n_neighbours long, is_seen boolean"
# SQL expressions for a path's contribution to each sum, over its source and offer columns.
_TERMS = {
    "total": "trust * weight * (base + value)",
    "total_weight": "trust * weight",
    "n_neighbours": "counts * size",
}


class _BroadcastLookup(NamedTuple):
    """Broadcast ``offers`` of long lists, keyed by list number, and the ``(user, longest)`` rows that refer to them."""

    offers: Broadcast
    readers: DataFrame


@dataclass(frozen=True)
class Recommender:
    """Scores items as weighted means over user -> source -> item paths.

    A path has weight ``trust * weight`` and value ``base + value``, and represents ``counts * size`` neighbours.

    Attributes:
        sources: User-to-source edges, as ``(user, source, trust, base, counts)``.
        offers: Source-to-item edges, as ``(source, item, weight, value, size)``.
        seen: The ``(user, item)`` pairs to exclude from recommendations.
        signed: Whether the underlying weights can be negative and cancel out.
        long_list: Skew threshold for the number of sources per user or offers per source.
    """

    sources: DataFrame
    offers: DataFrame
    seen: DataFrame
    signed: bool = False
    long_list: int = LONG_LIST

    @classmethod
    def user_based(
        cls, profiles: Profiles, measure: AnyMeasure, subjects: DataFrame | None = None
    ) -> "Recommender":
        """Build a recommender that averages the profile values of all users with positive similarity."""
        if isinstance(measure, Measure) and measure.min_common <= profiles.n_anchors:
            seen = profiles.cells.selectExpr("subject AS user", "link AS item")
            return cls(*sources_and_offers(profiles, measure, subjects), seen)
        similar = neighbours(profiles, measure, subjects).where("similarity > 0")
        return cls.from_similar_users(profiles, materialize(similar.drop("n_common")))

    @classmethod
    def from_similar_users(
        cls, profiles: Profiles, similar: DataFrame
    ) -> "Recommender":
        """Build a user-based recommender from precomputed, positive ``(subject, other, similarity)`` rows."""
        sources = similar.toDF("user", "source", "trust").selectExpr(
            "*", "0D AS base", "1 AS counts"
        )
        offers = profiles.cells.selectExpr(
            "subject AS source", "link AS item", "1Y AS weight", "value", "1Y AS size"
        )
        return cls(sources, offers, offers.selectExpr("source AS user", "item"))

    @classmethod
    def mean_centred(
        cls,
        cells: DataFrame,
        measure: AnyMeasure,
        hot_degree: int = HOT_DEGREE,
        users: DataFrame | None = None,
    ) -> "Recommender":
        """Build a recommender that averages similar users' mean-centred ratings and adds the target user's mean."""
        means = materialize(cells.groupBy("user").agg(F.avg("rating").alias("base")))
        centred = materialize(
            cells.join(means, "user").withColumn(
                "offset", F.col("rating") - F.col("base")
            )
        )
        offset_model = cls.fit(centred, "user", measure, users, hot_degree, "offset")
        return replace(
            offset_model, sources=offset_model.sources.drop("base").join(means, "user")
        )

    @classmethod
    def item_based(
        cls, cells: DataFrame, item_neighbours: DataFrame, signed: bool = True
    ) -> "Recommender":
        """Build a recommender that weights each user's ratings by precomputed item similarities, even negative ones."""
        sources = cells.selectExpr(
            "user", "item AS source", "1D AS trust", "rating AS base", "1 AS counts"
        )
        offers = item_neighbours.selectExpr(
            "subject AS source",
            "other AS item",
            "similarity AS weight",
            "0Y AS value",
            "1Y AS size",
        )
        return cls(sources, offers, cells.select("user", "item"), signed)

    @classmethod
    def fit(
        cls,
        cells: DataFrame,
        by: str,
        measure: AnyMeasure,
        users: DataFrame | None = None,
        hot_degree: int = HOT_DEGREE,
        value: str = "rating",
    ) -> "Recommender":
        """Fit on the ``value`` column, computing only the similarities needed for ``users`` (default: all)."""
        profiles = Profiles.of(
            cells, by, value, hot_degree, MAX_ANCHORS if by == "user" else 1
        )
        user_cells = cells if users is None else cells.join(users, "user", "left_semi")
        subjects = (
            None
            if users is None
            else materialize(user_cells.select(by).toDF("subject").distinct())
        )
        if by == "user":
            return cls.user_based(profiles, measure, subjects)
        similar = materialize(neighbours(profiles, measure, subjects))
        signed = not isinstance(measure, Measure) or measure.is_signed
        return cls.item_based(
            user_cells.withColumn("rating", F.col(value)), similar, signed
        )

    def scores(self) -> DataFrame:
        """Return ``(user, item, score, n_neighbours)`` for every unseen item reachable by at least one path."""
        skewed_sources, skewed_users = self._find_skew()
        return self._scored(
            self._path_sums(
                self.sources, self._pack(skewed_sources), self.seen, skewed_users
            )
        )

    def sums_off_lists(self, skewed_sources: DataFrame) -> DataFrame:
        """Return the complete path sums for unseen items reachable through sources not in ``skewed_sources``.

        The lists of ``skewed_sources`` contribute through lookups only and are never exploded.
        """
        (sources, skewed_edges), (offers, long_offers) = (
            [
                df.join(skewed_sources, "source", how)
                for how in ("left_anti", "left_semi")
            ]
            for df in (self.sources, self.offers)
        )
        short_list_model = replace(self, sources=sources, offers=offers)
        remaining_skewed_sources, skewed_users = short_list_model._find_skew()
        offer_lists = short_list_model._pack(remaining_skewed_sources)

        def sum_unseen(sources: DataFrame, seen: DataFrame) -> DataFrame:
            return (
                self._path_sums(sources, offer_lists, seen, skewed_users)
                .where("NOT is_seen")
                .drop("is_seen")
            )

        if skewed_sources.isEmpty():
            return sum_unseen(sources, self.seen)
        lookups = skewed_edges.groupBy("user").agg(
            F.collect_list(F.struct("source", *_SOURCE_FIELDS)).alias("lists")
        )
        lookups = materialize(lookups)
        # Only the sums of users with a skewed source need to be joined to its offers.
        complete_sums, partial_sums = (
            sum_unseen(*(df.join(lookups, "user", how) for df in (sources, self.seen)))
            for how in ("left_anti", "left_semi")
        )
        return complete_sums.union(
            partial_sums.join(lookups, "user")
            .select(*partial_sums.columns, F.inline("lists"))
            .join(long_offers, ["source", "item"], "left")
            .groupBy("user", "item")
            .agg(
                *(
                    F.expr(f"first({name}) + zeroifnull(sum({term})) AS {name}")
                    for name, term in _TERMS.items()
                )
            )
        )

    def top(self, n: int) -> DataFrame:
        """Return each user's top ``n`` unseen items as ``(user, rank, item, score, n_neighbours)``.

        Ties are broken by ascending item id.
        """
        skewed_sources, skewed_users = self._find_skew()
        offer_lists = self._pack(skewed_sources)
        if skewed_sources is None:
            return top_n_per_user(
                self._scored(
                    self._path_sums(
                        self.sources, offer_lists, self.seen, skewed_users, n
                    )
                ),
                n,
            )
        longest = materialize(
            self.sources.join(skewed_sources, "source")
            .groupBy("user")
            .agg(
                F.max(F.struct("length", "source", "trust", "base", "counts")).alias(
                    "longest"
                )
            )
            .select("user", "longest.*")
        )
        offers = self._in_order(longest)
        other_sources = self.sources.join(longest, ["user", "source"], "left_anti")
        if (
            _count_paths(other_sources, offer_lists).offers > _FEW_OFFERS
            and offers.count() <= _LOOKED_UP_OFFERS
        ):
            sums = materialize(
                self._path_sums(
                    other_sources,
                    offer_lists,
                    self.seen,
                    skewed_users,
                    n,
                    _build_broadcast_lookup(longest, offers),
                )
            )
            unaffected_sums, sums = (
                sums.join(longest, "user", how) for how in ("left_anti", "left_semi")
            )
        else:
            sources, seen = (
                df.join(longest, "user", "left_anti")
                for df in (self.sources, self.seen)
            )
            unaffected_sums = self._path_sums(
                sources, offer_lists, seen, skewed_users, n
            )
            sources, seen = (
                df.join(longest, "user", "left_semi")
                for df in (other_sources, self.seen)
            )
            sums = self._path_sums(sources, offer_lists, seen, skewed_users)
        affected_scores = self._with_longest(
            sums, other_sources.join(offer_lists, "source"), offers, longest, n
        )
        return top_n_per_user(
            self._scored(unaffected_sums).unionByName(affected_scores), n
        )

    def _find_skew(self) -> list[DataFrame | None]:
        """Return the sources with too many offers and the users with too many sources; each is ``None`` if empty."""

        def find_skewed_keys(key: str) -> DataFrame | None:
            df = self.offers if key == "source" else self.sources
            skewed = (
                df.groupBy(key)
                .agg(F.count("*").alias("length"))
                .where(F.col("length") > self.long_list)
            )
            return None if skewed.isEmpty() else materialize(skewed)

        return run_concurrently(
            self.sources.sparkSession, find_skewed_keys, ("source", "user")
        )

    def _pack(self, skewed_sources: DataFrame | None) -> DataFrame:
        """Collect each source's offers into parallel arrays with a ``length``, splitting long lists across rows."""
        offers, group_keys = self.offers, ["source"]
        if skewed_sources is not None:
            part = hash_bucket(F.ceil(F.col("length") / self.long_list), "item")
            offers = offers.join(skewed_sources, "source", "left").withColumn(
                "part", part
            )
            group_keys = ["source", "part"]
        return materialize(
            spread(offers, *group_keys)
            .groupBy(*group_keys)
            .agg(
                F.collect_list(F.struct("item", "weight", "value", "size")).alias(
                    "list"
                )
            )
            .select(
                "source",
                "list.item",
                "list.weight",
                "list.value",
                "list.size",
                F.size("list"),
            )
            .toDF("source", "items", "weights", "values", "sizes", "length")
        )

    @cached_property
    def _communities(self) -> DataFrame:
        return find_communities(self.seen)["user"]

    def _path_sums(
        self,
        sources: DataFrame,
        offer_lists: DataFrame,
        seen: DataFrame,
        skewed_users: DataFrame | None,
        n: int | None = None,
        lookup: _BroadcastLookup | None = None,
    ) -> DataFrame:
        """Aggregate paths by ``(user, item)``. Seen pairs get an ``is_seen`` row even if no path reaches them.

        Paths far outnumber their sums, so offers are shuffled to their user as arrays and exploded in tasks that can
        hold the sums in memory. Seen items are shuffled with them as separate arrays, to avoid reshuffling the sums.
        Skewed users are salted, so only their partial sums end up in one partition.
        If ``n`` is set, rows outside each user's top ``n`` candidates may be pruned. With a ``lookup``, that ranking
        accounts for the user's longest list, and items that overlap with the head of that list are also retained.
        """
        seen = seen.selectExpr("user", "array(item) AS items", "true AS is_seen")
        if skewed_users is None:
            return self._summed_at_users(sources, offer_lists, seen, n, lookup)
        regular, skewed = (
            [df.join(skewed_users, "user", how) for df in (sources, seen)]
            for how in ("left_anti", "left_semi")
        )
        salted = [
            df.withColumn("salt", F.xxhash64(key))
            for df, key in zip(skewed, ("source", "items"))
        ]
        return self._summed_at_users(
            regular[0], offer_lists, regular[1], n, lookup
        ).union(
            _sum_paths_by(
                ["user", "salt"],
                salted[0],
                offer_lists,
                salted[1],
                _count_paths(salted[0], offer_lists),
            )
        )

    def _summed_at_users(
        self,
        sources: DataFrame,
        offer_lists: DataFrame,
        seen: DataFrame,
        n: int | None,
        lookup: _BroadcastLookup | None,
    ) -> DataFrame:
        """Aggregate paths per user, partitioning users by community if the offer lists are too large to broadcast.

        Each list is then shuffled once per partition (``home``) rather than once per user. Users whose paths alone
        exceed a partition's capacity fall back to Spark's native aggregation, which can spill to disk.
        """
        counts = _count_paths(sources, offer_lists)
        if counts.offers <= _FEW_OFFERS:
            return _sum_paths_by(["user"], sources, offer_lists, seen, counts)
        n_partitions = max(
            parallelism(sources.sparkSession), math.ceil(counts.paths / SUMMED_ROWS)
        )
        loads = (
            sources.join(offer_lists, "source")
            .groupBy("user")
            .agg(F.sum("length").alias("load"))
        )
        members = materialize(loads.join(self._communities, "user", "left"))
        regular = members.where(F.col("load") <= SUMMED_ROWS)
        oversized = members.where(F.col("load") > SUMMED_ROWS)
        assignments = materialize(
            with_partition_id(
                regular, "user", compute_community_ranges(regular), n_partitions, "home"
            ).select("user", "home")
        )
        # If any source is a hot key, also partition by home to spread its users across tasks.
        partition_keys = (
            ["source"] if counts.most_paths <= PACKED_ROWS else ["source", "home"]
        )
        shared_lists = (
            spread(
                sources.join(assignments, "user"),
                *partition_keys,
                at_least=math.ceil(counts.readers / SUMMED_ROWS),
            )
            .groupBy("source", "home")
            .agg(F.collect_list(F.struct("user", *_SOURCE_FIELDS)).alias("readers"))
            .join(offer_lists, "source")
            .drop("source", "length")
        )
        user_rows = seen.select("user", F.col("items")[0].alias("item"))
        schema = f"{user_rows.schema.toNullable().toDDL()}, {_SUMS}"
        if lookup is not None:
            user_rows = user_rows.unionByName(lookup.readers, allowMissingColumns=True)
        user_rows = user_rows.join(oversized, "user", "left_anti").join(
            assignments, "user", "left"
        )
        user_rows = user_rows.withColumn(
            "home", F.coalesce("home", hash_bucket(n_partitions, "user"))
        )
        # Spark takes quadratic time to write a run of NULL arrays as Arrow, and linear time for empty ones.
        empty_arrays = {
            field.name: F.array().cast(field.dataType)
            for field in shared_lists.drop("home").schema
        }
        partitioned = shared_lists.unionByName(
            user_rows.withColumns(empty_arrays), allowMissingColumns=True
        ).repartitionById(n_partitions, "home")
        long_offers = None if lookup is None else lookup.offers
        sums = partitioned.mapInArrow(
            partial(sum_paths, n=n, signed=self.signed, long_offers=long_offers), schema
        )
        if oversized.isEmpty():
            return sums
        sources, seen = (
            df.join(oversized, "user", "left_semi") for df in (sources, seen)
        )
        return sums.union(
            _sum_paths_by(
                ["user"], sources, offer_lists, seen, _count_paths(sources, offer_lists)
            )
        )

    def _in_order(self, longest: DataFrame) -> DataFrame:
        """Return the offers of the ``longest`` lists, with a ``position`` by descending value if they carry weight."""
        offers = materialize(self.offers.join(longest, "source", "left_semi"))
        weighted_offers = offers.where(has_weight(F.col("weight"), self.signed))
        ranked = with_position(
            weighted_offers, [round_score(F.col("value")).desc(), "item"], ["source"]
        )
        return materialize(
            offers.join(
                ranked.select("source", "item", "position"), ["source", "item"], "left"
            )
        )

    def _with_longest(
        self,
        sums: DataFrame,
        other_lists: DataFrame,
        offers: DataFrame,
        longest: DataFrame,
        n: int,
    ) -> DataFrame:
        """Score a superset of the top ``n`` items for each user in ``longest``, without exploding that whole list.

        A very popular item is similar to nearly every other, so its list would be exploded for most users.
        However, an item reachable only through that list scores ``base + value`` regardless of its weight. Such
        items rank in the same order for every user, so it is enough to read a prefix guaranteed to contain ``n``
        of them. The ``sums`` over ``other_lists`` get their one missing term from a join. Of those, only the
        top-scoring rows and the rows that fall within the prefix (``early``) are materialized.
        """
        lengths = other_lists.select("user", "length").union(
            self.seen.select("user", F.lit(1))
        )
        depths = (
            lengths.join(longest, "user", "left_semi")
            .groupBy("user")
            .agg((F.sum("length") + n).alias("depth"))
        )
        full_scores = (
            sums.join(materialize(longest.join(depths, "user")), "user")
            .join(offers, ["source", "item"], "left")
            .withColumns(
                {
                    name: F.expr(f"{name} + zeroifnull({term})")
                    for name, term in _TERMS.items()
                }
            )
            .withColumn("early", F.expr("if(position < depth, position, NULL)"))
            .where(self._is_candidate | F.isnotnull("early"))
            .select(
                "user",
                "item",
                _weighted_score(),
                "n_neighbours",
                "early",
                self._is_candidate.alias("is_candidate"),
            )
        )
        retained = materialize(
            top_per_group(full_scores, ["user", "early"], [F.desc("score"), "item"], n)
        )
        excluded_positions = retained.where("early IS NOT NULL").selectExpr(
            "user", "early AS position"
        )
        prefix_sums = (
            spread(
                longest.join(excluded_positions.groupBy("user").count(), "user", "left")
            )
            .withColumn(
                "position",
                explode_buckets(F.least("length", F.zeroifnull("count") + n)),
            )
            .join(excluded_positions, ["user", "position"], "left_anti")
            .join(offers, ["source", "position"])
            .selectExpr(
                "user",
                "item",
                *(f"{term} AS {name}" for name, term in _TERMS.items()),
                "false AS is_seen",
            )
        )
        return (
            retained.where("is_candidate")
            .select("user", "item", "score", "n_neighbours")
            .union(self._scored(prefix_sums))
        )

    @property
    def _is_candidate(self) -> Column:
        return (
            has_weight(F.col("total_weight"), self.signed)
            & (F.col("n_neighbours") > 0)
            & ~F.col("is_seen")
        )

    def _scored(self, sums: DataFrame) -> DataFrame:
        return sums.where(self._is_candidate).select(
            "user", "item", _weighted_score(), "n_neighbours"
        )


def _build_broadcast_lookup(longest: DataFrame, offers: DataFrame) -> _BroadcastLookup:
    list_ids = materialize(
        with_position(longest.select("source").distinct(), ["source"])
    )
    list_ids = list_ids.selectExpr("source", "position AS number")
    offers_table = offers.join(list_ids, "source").drop("source").toArrow()
    user_rows = longest.join(list_ids, "source").select(
        "user", F.struct("number", *_SOURCE_FIELDS).alias("longest")
    )
    return _BroadcastLookup(
        longest.sparkSession.sparkContext.broadcast(offers_table), user_rows
    )


def _weighted_score() -> Column:
    return round_score(F.try_divide("total", "total_weight")).alias("score")


class _PathCounts(NamedTuple):
    """Statistics for the referenced offer lists: total offers, user references and paths, and max paths per list."""

    offers: int
    readers: int
    paths: int
    most_paths: int


def _count_paths(sources: DataFrame, offer_lists: DataFrame) -> _PathCounts:
    referenced_lists = sources.groupBy("source").count().join(offer_lists, "source")
    agg_exprs = (
        "sum(length)",
        "sum(count)",
        "sum(count * length)",
        "max(count * length)",
    )
    return _PathCounts(
        *(n or 0 for n in referenced_lists.selectExpr(*agg_exprs).first())
    )


def _sum_paths_by(
    home: list[str],
    sources: DataFrame,
    offer_lists: DataFrame,
    seen: DataFrame,
    counts: _PathCounts,
) -> DataFrame:
    """Partition offer lists and ``seen`` items by the ``home`` columns, then aggregate paths by ``(user, item)``."""
    repartition = partial(spread, at_least=math.ceil(counts.paths / SUMMED_ROWS))
    # Small offer tables are broadcast. Large ones use a shuffle join on source, where Spark splits skewed partitions.
    if counts.offers <= _FEW_OFFERS or counts.most_paths > PACKED_ROWS:
        sources = repartition(sources, *home)
    else:
        sources = spread(
            sources, "source", at_least=math.ceil(counts.paths / PACKED_ROWS)
        )
    packed = sources.join(offer_lists, "source").unionByName(
        repartition(seen, *home), allowMissingColumns=True
    )
    return (
        repartition(packed, *home)
        .sortWithinPartitions("user")
        .select("*", F.posexplode("items").alias("i", "item"))
        .withColumns(
            {
                name: F.col(f"{name}s")[F.col("i")]
                for name in ("weight", "value", "size")
            }
        )
        .groupBy("user", "item")
        .agg(
            *(
                F.expr(f"zeroifnull(sum({term})) AS {name}")
                for name, term in _TERMS.items()
            ),
            F.expr("count(is_seen) > 0 AS is_seen"),
        )
    )


def recommend(
    cells: DataFrame,
    by: str,
    measure: AnyMeasure,
    n: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` unseen items for ``users`` (default: all), using ``"user"`` or ``"item"`` neighbourhoods."""
    recommender = Recommender.fit(cells, by, measure, users)
    if isinstance(measure, Measure) and measure.disjoint is not None:
        return with_disjoint_profiles(recommender, cells, by, measure, n, users)
    return recommender.top(n)


def with_disjoint_profiles(
    recommender: Recommender,
    cells: DataFrame,
    by: str,
    measure: Measure,
    n: int,
    users: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``n`` items per user for a measure that also assigns a weight to disjoint profiles.

    An item not reachable through any overlapping profile scores an unweighted mean: of the item's ratings if ``by``
    is user, or of the user's if it is item. Only the first few such items can rank, so the rest are never scored.
    """
    reachable = materialize(recommender.scores().select("user", "item"))
    seen = (cells if users is None else cells.join(users, "user", "left_semi")).select(
        "user", "item"
    )
    catalogue = cells.groupBy("item").agg(
        (F.avg("rating") if by == "user" else F.lit(0)).alias("level")
    )
    candidates = materialize(
        reachable.union(top_unlisted_items(catalogue, seen.union(reachable), n))
    )
    predictions = predict(
        cells, candidates, by, measure, positive_only=by == "user"
    ).dropna()
    return top_n_per_user(
        predictions.withColumn("score", round_score(F.col("prediction"))), n
    )


def top_unlisted_items(catalogue: DataFrame, excluded: DataFrame, n: int) -> DataFrame:
    """For each user in ``excluded``, return at least the top ``n`` other items by descending ``level``, then id."""
    ranked = materialize(
        with_position(catalogue, [round_score(F.col("level")).desc(), "item"])
    )
    depth = F.least(F.col("count") + n, F.lit(max(1, ranked.count())))
    prefix = spread(excluded.groupBy("user").count(), "user").select(
        "user", explode_buckets(depth).alias("position")
    )
    return (
        prefix.join(ranked, "position")
        .join(excluded, ["user", "item"], "left_anti")
        .select("user", "item")
    )


def top_n_per_user(scored: DataFrame, n: int) -> DataFrame:
    """Rank each user's ``(item, score, n_neighbours)`` rows and keep the top ``n``, breaking ties by lower item id."""
    ranked = top_per_group(scored, ["user"], [F.desc("score"), "item"], n)
    return ranked.select("user", "rank", "item", "score", "n_neighbours")
