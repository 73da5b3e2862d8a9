"""Find the weighted neighbours for predictions without a self-join on hot keys.

In the terms of :mod:`likemind.operators.overlaps`, a prediction is requested for a subject and a link. Its
neighbours are the link's other cells, which fall into three categories:

* *Direct* neighbours are matched with the subject by the self-join.
* *Anchor-only* neighbours share only anchors with it. Their weight depends on the anchor ratings alone, so it is
  computed once per *subject group* (the subjects queried for a link that have the same anchor ratings ``x``) and
  *neighbour group*, or crowd (the link's cells whose subjects have the same ratings ``y`` on those anchors).
* *Disjoint* neighbours have no overlap with it, and count only under a measure that scores disjoint profiles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets
from likemind.functions.similarity import Measure, required_sums
from likemind.operators.ordering import top_per_group, with_position
from likemind.operators.overlaps import Profiles
from likemind.session import spread
from likemind.storage import materialize

PAIR_COLUMNS = ["subject", "link"]
_SUBJECT_GROUP_KEYS = ["link", "anchor", "x"]
_NEIGHBOUR_GROUP_KEYS = ["link", "anchor", "y"]
_WEIGHTED_COLUMNS = [*PAIR_COLUMNS, "slot", "weight", "value", "n"]


@dataclass(frozen=True)
class Neighbourhoods:
    """Neighbour search for the distinct ``(subject, link)`` query pairs in ``asked``.

    Results contain the pair, the measure's index as ``slot``, and a ``value`` with its ``weight``. A row
    may aggregate ``n`` neighbours.
    """

    profiles: Profiles
    asked: DataFrame
    measures: Sequence[Measure]
    positive_only: bool = True

    def everybody(self) -> DataFrame:
        """Return rows that sum to the totals over all neighbours; rows with negative ``n`` cancel double counting."""
        parts = [self._weigh(self._direct)]
        if self._anchors_count:
            parts += [
                self._whole_crowds(),
                _negate_contributions(self._weigh_by_anchor(self._taken)),
            ]
        if any(self._disjoint_weights):
            parts += self._whole_links()
        return reduce(
            DataFrame.union, (part.select(*_WEIGHTED_COLUMNS) for part in parts)
        )

    def nearest(self, k: int) -> DataFrame:
        """Return the ``k`` nearest neighbours per measure with their ``rank``, breaking ties by ascending id."""
        if any(self._disjoint_weights):
            raise ValueError(
                "a measure that rates disjoint profiles cannot be limited to k neighbours"
            )
        candidates = self._weigh(self._direct).select(*_WEIGHTED_COLUMNS, "other")
        if self._anchors_count:
            candidates = candidates.unionByName(self._nearest_in_crowds(k))
        return top_per_group(
            candidates, [*PAIR_COLUMNS, "slot"], [F.desc("weight"), "other"], k
        )

    @property
    def _min_common(self) -> int:
        return min(measure.min_common for measure in self.measures)

    @property
    def _disjoint_weights(self) -> list[float]:
        return [float(measure.disjoint or 0) for measure in self.measures]

    @property
    def _anchors_count(self) -> bool:
        return self._min_common <= self.profiles.n_anchors

    @cached_property
    def _anchors(self) -> DataFrame:
        return materialize(self.profiles.anchors)

    @property
    def _members(self) -> DataFrame:
        anchored = self.profiles.cells.where("anchor IS NOT NULL")
        return anchored.selectExpr(
            "subject AS other", "link", "value", "anchor", "anchor_ratings AS y"
        )

    def _overlaps(self) -> DataFrame:
        sums = self.profiles.overlap_sums(
            required_sums(self.measures),
            self.asked.select("subject"),
            skip_anchors=True,
        )
        return sums.where(
            (F.col("subject") != F.col("other"))
            & (F.col("n_common") >= self._min_common)
        )

    @cached_property
    def _direct(self) -> DataFrame:
        """Each direct neighbour as ``other``, with its ``value`` and the sums over the overlap."""
        profiles, hot_links, overlaps = (
            self.profiles,
            self.profiles.hot_links,
            self._overlaps(),
        )
        others = profiles.cells.selectExpr("subject AS other", "link", "value")

        def join_via_link(queries: DataFrame, overlaps: DataFrame) -> DataFrame:
            return (
                spread(queries, profiles.spread_by)
                .join(others, "link")
                .join(overlaps, ["subject", "other"])
            )

        if hot_links is None:
            return join_via_link(self.asked, overlaps)
        # Join the side with less fan-out first: the link's cells, or the subject's overlaps if the link is hot.
        overlaps = materialize(overlaps)
        hot = (
            self.asked.join(hot_links, "link", "left_semi")
            .join(overlaps, "subject")
            .join(others, ["other", "link"])
        )
        direct = join_via_link(
            self.asked.join(hot_links, "link", "left_anti"), overlaps
        ).unionByName(hot)
        return materialize(direct) if self._anchors_count else direct

    @cached_property
    def _taken(self) -> DataFrame:
        """The members to exclude from each pair's neighbour groups: its direct neighbours and its own subject."""
        excluded = self._direct.select(*PAIR_COLUMNS, "other").union(
            self.asked.select(*PAIR_COLUMNS, "subject")
        )
        return materialize(
            excluded.join(self._anchors, "subject").join(
                self._members, ["other", "link", "anchor"]
            )
        )

    def _weigh(self, sums: DataFrame) -> DataFrame:
        """Return one weighted row per neighbour and applicable measure, minus the :meth:`_whole_links` contribution."""
        weights = {
            f"weight_{slot}": measure.value()
            for slot, measure in enumerate(self.measures)
        }
        weighted = sums.withColumns(weights).select(
            "*", F.posexplode(F.array(*weights)).alias("slot", "weight")
        )
        is_valid = F.col("weight").isNotNull() & (
            (F.col("weight") > 0) | F.lit(not self.positive_only)
        )
        disjoint_weight = F.lit(self._disjoint_weights)[F.col("slot")]
        return weighted.where(is_valid | (disjoint_weight != 0)).withColumns(
            {
                "weight": F.when(is_valid, F.col("weight")).otherwise(0)
                - disjoint_weight,
                "n": is_valid.cast("long") - (disjoint_weight != 0).cast("long"),
            }
        )

    def _weigh_by_anchor(self, ratings: DataFrame) -> DataFrame:
        sums = self.profiles.anchor_sums(required_sums(self.measures))
        valid_n_common = F.when(sums["n_common"] >= self._min_common, sums["n_common"])
        return self._weigh(
            ratings.withColumns(sums | {"n_common": valid_n_common}).where(
                "n_common IS NOT NULL"
            )
        )

    def _crowds_from(self, subject_groups: DataFrame) -> DataFrame:
        """Join each subject group to its neighbour groups, with their ``size``, mean ``value`` and ``weight``."""
        neighbour_groups = self._members.groupBy(*_NEIGHBOUR_GROUP_KEYS).agg(
            F.count("*").alias("size"), F.avg("value").alias("value")
        )
        return self._weigh_by_anchor(
            subject_groups.join(neighbour_groups, ["link", "anchor"])
        )

    def _whole_crowds(self) -> DataFrame:
        """Aggregate all neighbours that share the anchor into one row per pair, measure and weight sign."""
        queries = self.asked.join(self._anchors, "subject")
        group_totals = (
            self._crowds_from(queries.select(*_SUBJECT_GROUP_KEYS).distinct())
            .groupBy(*_SUBJECT_GROUP_KEYS, "slot", F.signum("weight").alias("sign"))
            .agg(
                F.expr("sum(weight * size) AS weight"),
                F.expr(
                    "try_divide(sum(weight * size * value), sum(weight * size)) AS value"
                ),
                F.expr("sum(n * size) AS n"),
            )
        )
        return queries.join(materialize(group_totals), _SUBJECT_GROUP_KEYS)

    def _nearest_in_crowds(self, k: int) -> DataFrame:
        """Return the top-``k`` candidates among the anchor-only neighbours.

        All pairs in a subject group rank these neighbours identically, so they share one ranked list. Each pair
        reads ``k`` entries, plus one for each member it must exclude.
        """
        queries = materialize(
            self.asked.join(self._anchors, "subject")
            .join(self._taken.groupBy(*PAIR_COLUMNS).count(), PAIR_COLUMNS, "left")
            .select(
                "subject",
                *_SUBJECT_GROUP_KEYS,
                (k + F.zeroifnull("count")).alias("depth"),
            )
        )
        list_keys = [*_SUBJECT_GROUP_KEYS, "slot"]
        weight_window = Window.partitionBy(*list_keys).orderBy(F.desc("weight"))
        n_preceding = F.sum("size").over(weight_window) - F.sum("size").over(
            weight_window.rangeBetween(0, 0)
        )
        ranked_lists = materialize(
            self._crowds_from(
                queries.groupBy(*_SUBJECT_GROUP_KEYS).agg(F.max("depth").alias("depth"))
            )
            .withColumn("room", F.col("depth") - n_preceding)
            .where("room > 0")
            .select(
                *list_keys,
                "y",
                "weight",
                "n",
                "depth",
                explode_buckets(F.least("size", "room")).alias("position"),
            )
            .join(
                with_position(self._members, ["other"], _NEIGHBOUR_GROUP_KEYS),
                [*_NEIGHBOUR_GROUP_KEYS, "position"],
            )
            .withColumn(
                "place",
                F.row_number().over(weight_window.orderBy(F.desc("weight"), "other"))
                - 1,
            )
            .where("place < depth")
            .select(
                *list_keys,
                "weight",
                "value",
                "n",
                "other",
                F.floor(F.col("place") / k).alias("page"),
            )
        )
        return (
            spread(queries, *PAIR_COLUMNS)
            .withColumn("page", explode_buckets(F.ceil(F.col("depth") / k)))
            .join(ranked_lists, [*_SUBJECT_GROUP_KEYS, "page"])
            .join(self._taken, [*PAIR_COLUMNS, "other"], "left_anti")
            .select(*_WEIGHTED_COLUMNS, "other")
        )

    def _whole_links(self) -> list[DataFrame]:
        """Apply the disjoint-profile weight to each link's cells in aggregate, excluding the pair's own cell."""
        cells = self.profiles.cells
        link_stats = materialize(
            cells.groupBy("link").agg(
                F.avg("value").alias("value"), F.count("*").alias("n")
            )
        )

        def apply_weights(df: DataFrame) -> DataFrame:
            disjoint_weights = F.posexplode(F.lit(self._disjoint_weights)).alias(
                "slot", "given"
            )
            return (
                df.select("*", disjoint_weights)
                .where("given != 0")
                .withColumn("weight", F.expr("given * n"))
            )

        own_cells = self.asked.join(cells, PAIR_COLUMNS).withColumn("n", F.lit(1))
        return [
            apply_weights(self.asked.join(link_stats, "link")),
            _negate_contributions(apply_weights(own_cells)),
        ]


@dataclass(frozen=True)
class StoredNeighbourhoods(Neighbourhoods):
    """Neighbour search that looks up precomputed similarities for a single measure.

    Attributes:
        similarities: ``(subject, other, similarity)`` for direct neighbours.
        crowd_similarities: ``(anchor, x, y, similarity)``, or ``None`` if anchors alone give no similarity.
    """

    measures: Sequence[Measure] = (Measure("stored", {}, "similarity"),)
    similarities: DataFrame | None = None
    crowd_similarities: DataFrame | None = None

    @property
    def _anchors_count(self) -> bool:
        return self.crowd_similarities is not None

    def _overlaps(self) -> DataFrame:
        return self.similarities.join(self.asked, "subject", "left_semi")

    def _weigh_by_anchor(self, ratings: DataFrame) -> DataFrame:
        return self._weigh(ratings.join(self.crowd_similarities, ["anchor", "x", "y"]))


def _negate_contributions(df: DataFrame) -> DataFrame:
    return df.withColumns({"weight": -F.col("weight"), "n": -F.col("n")})
