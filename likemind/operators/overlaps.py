"""Pairwise overlap computation: the self-join used by every neighbourhood method.

User-user and item-item similarity are the same computation with the axes swapped. The entities being
compared are *subjects*, and the join keys they can share are *links*. A *cell* is one entry of the rating matrix.

A link with ``d`` cells yields ``d * d`` pairs, so a single high-degree link can badly skew the join.
Three techniques handle these *hot* links without approximating the result:

* A subject's *anchors* are its links among the few hottest overall or, if it has none, its own hottest link.
  Its anchor ratings are denormalised onto all its cells. Two subjects are not joined on their shared anchors:
  if they match on any other link, the anchor terms are added afterwards. Pairs that share only anchors
  are either not needed (a correlation requires two points) or are processed in bulk, once per
  pair of anchor rating patterns, see :mod:`likemind.operators.neighbourhoods`.
* *Popular* links, shared by a large fraction of subjects, bypass the join. They are aggregated using
  matrix products, see :mod:`likemind.operators.tile_products`.
* The remaining joins on hot links are salted into tiles of bounded size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likemind.functions.hashing import explode_buckets, hash_bucket
from likemind.functions.numeric import finite_or_null
from likemind.functions.similarity import (
    AnyMeasure,
    Measure,
    RankMeasure,
    required_sums,
)
from likemind.operators.tile_products import BAND_SUBJECTS, POPULAR_ONE_IN, TileSums
from likemind.session import parallelism, spread
from likemind.storage import materialize

HOT_DEGREE = 1_024
MAX_ANCHORS = 8
# Number of pairs or paths a task aggregates in memory. Several times as many fit when packed into arrays.
SUMMED_ROWS = 3_000_000
PACKED_ROWS = 5 * SUMMED_ROWS
_SMALL_TABLE = 2_000_000
# Maximum overlap size that is ranked by sorting within a single task.
_SORTED_OVERLAP = 1_000_000
_SUBJECTS = ["subject", "other"]
_OPPOSITE_AXIS = {"user": "item", "item": "user"}


def opposite_axis(by: str) -> str:
    """Return the axis to join on: ``item`` when comparing users, ``user`` when comparing items."""
    if by not in _OPPOSITE_AXIS:
        raise ValueError(f"neighbourhoods are by 'user' or by 'item', not by {by!r}")
    return _OPPOSITE_AXIS[by]


@dataclass(frozen=True)
class Profiles:
    """User or item rating profiles, with the skew statistics needed to plan their self-join.

    Attributes:
        cells: ``subject``, ``link``, ``rating``, ``value`` (averaged in predictions), ``is_hot``, ``is_popular``,
            ``is_anchor``, and the subject's ``anchor`` and ``anchor_ratings`` (NULL if it has no hot link).
        hot_links: The links with more than ``hot_degree`` cells, or ``None`` if there are none.
        spread_by: The partition key for the left side of the self-join.
        shared_anchors: The highest-degree links. A subject with any of them uses the first as its ``anchor``, and
            has a rating or NULL for each of them.
        n_hot: The number of hot links, ``n_popular`` of which are popular.
        n_packed: The number of pairs shuffled by subject as packed arrays, or 0 if packing does not suit the table.
        n_hot_pairs: The number of pairs on hot links, first including and then excluding the shared anchors.
    """

    cells: DataFrame
    hot_links: DataFrame | None
    hot_degree: int
    spread_by: str
    shared_anchors: Sequence = ()
    n_subjects: int = 0
    n_hot: int = 0
    n_popular: int = 0
    n_packed: int = 0
    n_hot_pairs: Sequence[float] = (0, 0)

    @classmethod
    def of(
        cls,
        cells: DataFrame,
        by: str,
        value: str = "rating",
        hot_degree: int = HOT_DEGREE,
        max_anchors: int = 1,
    ) -> "Profiles":
        """Build user or item profiles from ``(user, item, rating)`` cells, ideally a materialized table.

        Multiple anchors only benefit operations that do not enumerate the pairs, such as predictions.
        """
        cells = cells.select(by, opposite_axis(by), "rating", value).toDF(
            "subject", "link", "rating", "value"
        )
        degrees = cells.groupingSets([["subject"], ["link"]], "subject", "link").agg(
            F.count("*").alias("n")
        )
        stat_exprs = (
            "max(nvl2(subject, n, 0))",
            "max(nvl2(link, n, 0))",
            "sum(nvl2(link, n, 0))",
            "count(subject)",
        )
        pair_count_agg = (
            f"sum(if(link IS NOT NULL AND n <= {hot_degree}, n * (n + 1) DIV 2, 0))"
        )
        stats = (
            n or 0 for n in degrees.selectExpr(*stat_exprs, pair_count_agg).first()
        )
        max_subject_degree, max_link_degree, n_cells, n_subjects, n_pairs = stats
        # Spark broadcasts a small table, so partitioning by subject lets the pairs be aggregated
        # without another shuffle. A large or skewed table must be partitioned by the join key.
        is_balanced = max_subject_degree * parallelism(cells.sparkSession) <= n_cells
        spread_by = "subject" if n_cells <= _SMALL_TABLE and is_balanced else "link"
        # With few subjects relative to the pair count, map-side aggregation saves more shuffle than packing does.
        fits_in_task = (
            max_subject_degree * min(max_link_degree, hot_degree) <= PACKED_ROWS
        )
        n_packed = (
            n_pairs
            if spread_by == "link"
            and is_balanced
            and fits_in_task
            and n_pairs < n_subjects**2
            else 0
        )
        if max_link_degree <= hot_degree:
            defaults = {
                "is_hot": F.lit(False),
                "is_popular": F.lit(False),
                "anchor": F.lit(None).cast(cells.schema["link"].dataType),
                "anchor_ratings": F.lit(None).cast("array<double>"),
                "is_anchor": F.lit(False),
            }
            return cls(
                cells.withColumns(defaults),
                None,
                hot_degree,
                spread_by,
                (),
                n_subjects,
                n_packed=n_packed,
            )
        hot_links = materialize(
            cells.groupBy("link").count().where(F.col("count") > hot_degree)
        )
        anchors, shared = _choose_anchors(cells, hot_links, max_anchors)
        is_popular = F.zeroifnull("count") * POPULAR_ONE_IN >= n_subjects
        flags = {"is_hot": F.col("count").isNotNull(), "is_popular": is_popular}
        flagged = cells.join(hot_links, "link", "left").withColumns(flags).drop("count")
        is_anchor = F.col("link").eqNullSafe(F.col("anchor")) | F.col("link").isin(
            shared
        )
        anchored = materialize(
            flagged.join(anchors, "subject", "left").withColumn("is_anchor", is_anchor)
        )
        pairs_per_link = F.pow("count", 2) / 2
        pair_count_agg = F.sum(pairs_per_link), F.sum(
            F.when(F.col("link").isin(shared), 0).otherwise(pairs_per_link)
        )
        n_hot, n_popular, *n_pairs = hot_links.agg(
            F.count("*"), F.count_if(is_popular), *pair_count_agg
        ).first()
        return cls(
            anchored,
            hot_links,
            hot_degree,
            spread_by,
            shared,
            n_subjects,
            n_hot,
            n_popular,
            n_packed,
            n_pairs,
        )

    @property
    def n_anchors(self) -> int:
        """The length of ``anchor_ratings``."""
        return len(self.shared_anchors)

    @property
    def anchors(self) -> DataFrame:
        """``(subject, anchor, x)`` for every subject with anchors, where ``x`` holds its anchor ratings."""
        return (
            self.cells.where("is_anchor")
            .selectExpr("subject", "anchor", "anchor_ratings AS x")
            .distinct()
        )

    def co_ratings(
        self,
        subjects: DataFrame | None = None,
        *,
        skip_anchors: bool = False,
        skip_popular: bool = False,
    ) -> DataFrame:
        """Return one row per link shared by ``subject`` and ``other``, with their ratings ``x`` and ``y``.

        Self-pairs are included. ``subjects`` filters the left side before the join.
        """
        left, right = self._sides("NOT is_hot", subjects)
        pairs = spread(left, self.spread_by).join(right, "link")
        if (
            not self._has_hot_pairs(skip_anchors)
            or skip_popular
            and self.n_popular == self.n_hot
        ):
            return pairs
        return pairs.unionByName(
            self._hot_co_ratings(subjects, skip_anchors, skip_popular)
        )

    def partial_sums(
        self, tiles: TileSums, subjects: DataFrame | None, skip_anchors: bool
    ) -> DataFrame:
        """Return partial sums for each pair: one row per shared link, or one for all popular links combined.

        Single-link rows also include the two cells' ``value_x`` and ``value_y``.
        """
        # Shared anchors are the hottest links. If no other link is popular, the matrix product would yield no pairs.
        use_matmul = tiles.has_product_form and self.n_popular > (
            self.n_anchors if skip_anchors else 0
        )
        if self.n_packed > self.n_hot_pairs[skip_anchors] and (
            subjects is None or tiles.n_splits
        ):
            pairs = self._co_ratings_at_subject(tiles, subjects, skip_anchors)
            use_matmul = False
        else:
            pairs = self.co_ratings(
                subjects, skip_anchors=skip_anchors, skip_popular=use_matmul
            )
        terms = [
            f"if(getbit(value_x | value_y, {split}) = 0, {term}, 0) AS {name}_{split}"
            for split in range(tiles.n_splits)
            for name, term in tiles.sums.items()
        ] or [f"{term} AS {name}" for name, term in tiles.sums.items()]
        pairs = pairs.where("subject <= other") if tiles.half else pairs
        link_terms = pairs.selectExpr(
            *tiles.mine, *tiles.theirs, *terms, "value_x", "value_y"
        )
        if not use_matmul:
            return link_terms
        sides = zip(
            self._sides("is_popular", subjects), ("is_anchor", "other_is_anchor")
        )
        left, right = (
            side.withColumn("on_anchor", F.col(flag) & skip_anchors)
            for side, flag in sides
        )
        n_left = self.n_subjects if subjects is None else subjects.distinct().count()
        products = tiles.over(
            left, right, n_left, self.n_subjects, min(self.hot_degree, BAND_SUBJECTS)
        )
        return link_terms.unionByName(products, allowMissingColumns=True)

    def overlap_sums(
        self,
        sums: Mapping[str, str],
        subjects: DataFrame | None = None,
        *,
        skip_anchors: bool = False,
    ) -> DataFrame:
        """Sum expressions in ``x`` and ``y`` over all links shared by each ``(subject, other)`` pair.

        Without ``subjects``, each pair appears once, with ``subject <= other``. With ``skip_anchors``,
        pairs that share only anchors are omitted; all other sums are complete.
        """
        tiles = TileSums(sums, half=subjects is None)
        totals = [F.sum(name).alias(name) for name in sums]
        if not skip_anchors or self.hot_links is None:
            return (
                self.partial_sums(tiles, subjects, False)
                .groupBy("subject", "other")
                .agg(*totals)
            )
        tiles = replace(
            tiles,
            mine=("subject", "anchor", "anchor_x"),
            theirs=("other", "other_anchor", "anchor_y"),
        )
        rating_sql = "max(if(anchor = other_anchor, anchor_{}[{}], NULL))"
        slots = range(self.n_anchors)
        anchor_aggs = [
            F.array(*(F.expr(rating_sql.format(side, slot)) for slot in slots)).alias(
                side
            )
            for side in "xy"
        ]
        grouped = (
            self.partial_sums(tiles, subjects, True)
            .groupBy("subject", "other")
            .agg(*totals, *anchor_aggs)
        )
        anchor_totals = self.anchor_sums(sums)
        return grouped.select(
            "subject",
            "other",
            *((F.col(name) + anchor_totals[name]).alias(name) for name in sums),
        )

    def anchor_sums(self, sums: Mapping[str, str]) -> dict[str, Column]:
        """Build columns that sum each term over the anchors rated in both arrays ``x`` and ``y``."""
        terms = {
            name: f"zip_with(x, y, (x, y) -> if(x + y IS NULL, 0, {term}))"
            for name, term in sums.items()
        }
        return {
            name: sum(F.expr(term)[slot] for slot in range(self.n_anchors))
            for name, term in terms.items()
        }

    def _hot_co_ratings(
        self, subjects: DataFrame | None, skip_anchors: bool, skip_popular: bool = False
    ) -> DataFrame:
        left, right = self._sides(
            "is_hot AND NOT is_popular" if skip_popular else "is_hot", subjects
        )
        # When anchors are skipped, an anchor cell joins only to non-anchor cells.
        key_sql = f"explode(if({skip_anchors} AND NOT is_anchor, array(false, true), array(false))) AS on_anchor"
        left = left.selectExpr("*", key_sql)
        right = right.withColumn("on_anchor", right.other_is_anchor & skip_anchors)
        return tiled_join(left, right, ["link", "on_anchor"], self.hot_degree).drop(
            "on_anchor"
        )

    def _co_ratings_at_subject(
        self, tiles: TileSums, subjects: DataFrame | None, skip_anchors: bool
    ) -> DataFrame:
        """Return the :meth:`co_ratings` required by ``tiles``, partitioned by ``subject``.

        In a sparse table most pairs share only one link, so map-side aggregation does not help. Instead, each cell is
        shuffled by subject with arrays of its link's cells, which are exploded and summed without another shuffle.
        Pairs on hot links, which must be the minority, are included as single-element arrays.
        """
        slots = {
            f"slot{slot}": F.col("anchor_ratings")[slot]
            for slot in range(self.n_anchors)
        }
        cell_cols = ("subject", "rating", "value")
        anchor_cols = ("anchor", *slots)
        cells = self.cells.where(
            "NOT is_hot AND link IS NOT NULL AND subject IS NOT NULL"
        ).withColumns(slots)
        n_rows = (
            (self.n_packed + self.n_hot_pairs[skip_anchors])
            * (1 if tiles.half else 2)
            * max(1, tiles.n_splits)
        )
        if subjects is not None:
            n_rows *= subjects.distinct().count() / self.n_subjects
        link_arrays = (
            spread(cells, "link", at_least=math.ceil(n_rows / PACKED_ROWS))
            .groupBy("link")
            .agg(
                F.sort_array(F.collect_list(F.struct(*cell_cols, *anchor_cols))).alias(
                    "list"
                )
            )
            .selectExpr(
                "link",
                "list",
                *(f"list.{name} AS {name}s" for name in (*cell_cols, *anchor_cols)),
            )
        )
        if subjects is None:
            cells_with_arrays = link_arrays.select("*", F.inline("list"))
        else:
            cells_with_arrays = cells.join(subjects, "subject", "left_semi").join(
                link_arrays, "link"
            )
        array_sql = (
            "slice({0}s, array_position(subjects, subject), size(subjects))"
            if tiles.half
            else "{0}s"
        )
        packed = cells_with_arrays.selectExpr(
            *cell_cols,
            *anchor_cols,
            *(f"{array_sql.format(name)} AS {name}s" for name in cell_cols),
            *(
                f"if(anchor IS NULL, NULL, {array_sql.format(name)}) AS {name}s"
                for name in anchor_cols
            ),
        )
        if self._has_hot_pairs(skip_anchors):
            hot_pairs = self._hot_co_ratings(subjects, skip_anchors).where(
                "subject <= other" if tiles.half else "true"
            )
            left = (
                "subject",
                "x",
                "value_x",
                "anchor",
                *(f"anchor_x[{slot}]" for slot in range(self.n_anchors)),
            )
            right = (
                "other",
                "y",
                "value_y",
                "other_anchor",
                *(f"anchor_y[{slot}]" for slot in range(self.n_anchors)),
            )
            packed = packed.union(
                hot_pairs.selectExpr(*left, *(f"array({field})" for field in right))
            )
        return (
            spread(packed, "subject", at_least=math.ceil(n_rows / SUMMED_ROWS))
            .select("*", F.posexplode("subjects").alias("i", "other"))
            .selectExpr(
                *("subject", "rating AS x", "value AS value_x", "anchor"),
                *(
                    "other",
                    "ratings[i] AS y",
                    "`values`[i] AS value_y",
                    "anchors[i] AS other_anchor",
                ),
                f"array({', '.join(slots)}) AS anchor_x",
                f"array({', '.join(f'{name}s[i]' for name in slots)}) AS anchor_y",
            )
        )

    def _has_hot_pairs(self, skip_anchors: bool) -> bool:
        return self.n_hot > (self.n_anchors if skip_anchors else 0)

    def _sides(
        self, condition: str, subjects: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        cols = (
            "link",
            "subject",
            "rating",
            "value",
            "is_anchor",
            "anchor",
            "anchor_ratings",
        )
        cells = self.cells.where(condition)
        left = (
            cells if subjects is None else cells.join(subjects, "subject", "left_semi")
        )
        return (
            left.select(*cols).toDF(
                "link", "subject", "x", "value_x", "is_anchor", "anchor", "anchor_x"
            ),
            cells.select(*cols).toDF(
                "link",
                "other",
                "y",
                "value_y",
                "other_is_anchor",
                "other_anchor",
                "anchor_y",
            ),
        )


def similarities(
    profiles: Profiles,
    measures: Sequence[Measure],
    subjects: DataFrame | None = None,
    *,
    min_common: int = 1,
    skip_anchors: bool = False,
) -> DataFrame:
    """Return ``subject``, ``other``, ``n_common`` and one column per measure for every overlapping pair.

    The result includes self-pairs and both orderings of each pair; one ordering is computed and then mirrored.
    ``skip_anchors`` excludes pairs that share only anchors.
    """
    skip_anchors = skip_anchors or min_common > profiles.n_anchors
    sums = profiles.overlap_sums(
        required_sums(measures), subjects, skip_anchors=skip_anchors
    )
    scores = sums.where(F.col("n_common") >= min_common).select(
        "subject",
        "other",
        "n_common",
        *(measure.value().alias(measure.name) for measure in measures),
    )
    return scores if subjects is not None else _symmetrise_pairs(scores)


def neighbours(
    profiles: Profiles,
    measure: AnyMeasure,
    subjects: DataFrame | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return ``(subject, other, n_common, similarity)`` for overlapping pairs, excluding self-pairs and NULL scores.

    ``among`` optionally restricts the computation to the given ``(subject, other)`` candidate pairs.
    """

    def filter_candidates(df: DataFrame) -> DataFrame:
        return df if among is None else df.join(among, _SUBJECTS, "left_semi")

    if isinstance(measure, Measure):
        pairs = filter_candidates(
            similarities(profiles, [measure], subjects, min_common=measure.min_common)
        )
    elif isinstance(measure, RankMeasure):
        sums = (
            F.expr(f"sum({term}) AS {name}")
            for name, term in required_sums([measure.of_ranks]).items()
        )
        fits_in_task = (
            profiles.cells.groupBy("subject")
            .count()
            .where(F.col("count") > _SORTED_OVERLAP)
            .isEmpty()
        )
        rank_fn = _rank_by_sorting if fits_in_task else _ranked
        rank_sums = (
            rank_fn(filter_candidates(profiles.co_ratings(subjects)))
            .groupBy(*_SUBJECTS)
            .agg(*sums)
        )
        pairs = rank_sums.select(*_SUBJECTS, "n_common", measure.of_ranks.value())
    else:
        grouped = filter_candidates(profiles.co_ratings(subjects)).groupBy(*_SUBJECTS)
        pairs = grouped.agg(
            F.count("*"), finite_or_null(measure(F.col("x"), F.col("y")).cast("double"))
        )
    return pairs.toDF(*_SUBJECTS, "n_common", "similarity").where(
        "subject != other AND similarity IS NOT NULL"
    )


def _rank_by_sorting(co_ratings: DataFrame) -> DataFrame:
    """Compute the same ranks as :func:`_ranked` with one shuffle by pair, which the downstream aggregation reuses."""

    def mean_rank(side: str) -> Column:
        window = Window.partitionBy(*_SUBJECTS).orderBy(side)
        return F.when(
            F.isnotnull(side), (F.rank().over(window) + F.count("*").over(window)) / 2
        ).alias(side)

    return co_ratings.select(*_SUBJECTS, *map(mean_rank, "xy")).dropna(
        subset=["x", "y"]
    )


def _ranked(co_ratings: DataFrame) -> DataFrame:
    """Replace ``x`` and ``y`` with their ranks within each overlap, assigning ties their mean rank.

    Ranks are derived from counts per distinct rating, so a large overlap is never shuffled into a single partition.
    """
    ratings = materialize(co_ratings.select(*_SUBJECTS, "x", "y"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_SUBJECTS).orderBy("rating")
    )
    ranked = ratings
    for side in "xy":
        counts = ratings.groupBy(*_SUBJECTS, F.col(side).alias("rating")).count()
        ranks = counts.select(
            *_SUBJECTS, "rating", cumulative_count - (F.col("count") - 1) / 2
        )
        ranked = ranked.join(
            ranks.toDF(*_SUBJECTS, side, f"rank_{side}"), [*_SUBJECTS, side]
        )
    return ranked.selectExpr(*_SUBJECTS, "rank_x AS x", "rank_y AS y")


def _choose_anchors(
    cells: DataFrame, hot_links: DataFrame, max_anchors: int
) -> tuple[DataFrame, list]:
    """Return ``(subject, anchor, anchor_ratings)`` and the highest-degree links selected as shared anchors.

    Each additional shared anchor avoids pairing its cells but adds rating patterns, each of which is compared with
    every anchored subject. The number of shared anchors is chosen to minimise the sum of these two costs.
    """
    links, degrees = zip(
        *hot_links.orderBy(F.desc("count"), F.desc("link")).limit(max_anchors).collect()
    )
    rating = F.col("rating").cast("double")
    subjects = materialize(
        cells.join(hot_links, "link")
        .groupBy("subject")
        .agg(
            F.max(F.struct("count", "link", rating.alias("rating"))).alias("hottest"),
            F.array(
                *(F.max(F.when(F.col("link") == link, rating)) for link in links)
            ).alias("pattern"),
        )
    )

    def slice_pattern(width: int) -> Column:
        return F.when(
            F.col("hottest.link").isin(*links[:width]), F.slice("pattern", 1, width)
        )

    def estimate_cost(width: int) -> Column:
        n_patterns = F.count_distinct(slice_pattern(width))
        n_rows = F.count(slice_pattern(width)).cast("double")
        n_pairs = sum(float(degree) ** 2 for degree in degrees[width:])
        return F.when(
            (2 * n_patterns <= n_rows) | F.lit(width == 1),
            n_patterns * n_rows + n_pairs,
        ).otherwise(math.inf)

    costs = (
        subjects.select(*map(estimate_cost, range(1, len(links) + 1))).first()
        if len(links) > 1
        else [0]
    )
    width = costs.index(min(costs)) + 1
    anchor = F.when(slice_pattern(width).isNotNull(), links[0]).otherwise(
        F.col("hottest.link")
    )
    ratings = F.coalesce(
        slice_pattern(width), F.array("hottest.rating", *[F.lit(None)] * (width - 1))
    )
    return subjects.select(
        "subject", anchor.alias("anchor"), ratings.alias("anchor_ratings")
    ), list(links[:width])


def _symmetrise_pairs(half: DataFrame) -> DataFrame:
    exploded = half.selectExpr(
        "*", "explode(if(subject = other, array(false), array(false, true))) AS swap"
    )
    return exploded.selectExpr(
        "if(swap, other, subject) AS subject",
        "if(swap, subject, other) AS other",
        *half.columns[2:],
    )


def tiled_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], rows_per_tile: int
) -> DataFrame:
    """Perform a salted many-to-many join, limiting each salted key to about ``rows_per_tile`` rows per side.

    Within each join key, ``left`` is hash-bucketed by its ``subject`` column and ``right`` by its ``other`` column.
    """

    def count_buckets(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / rows_per_tile).alias(output_col)
        )

    bucket_counts = materialize(
        count_buckets(left, "n_rows").join(count_buckets(right, "n_columns"), join_keys)
    )
    left = left.join(bucket_counts, join_keys).select(
        *left.columns,
        hash_bucket(F.col("n_rows"), "subject").alias("tile_row"),
        explode_buckets(F.col("n_columns")).alias("tile_column"),
    )
    right = right.join(bucket_counts, join_keys).select(
        *right.columns,
        explode_buckets(F.col("n_rows")).alias("tile_row"),
        hash_bucket(F.col("n_columns"), "other").alias("tile_column"),
    )
    keys = [*join_keys, "tile_row", "tile_column"]
    # Force a sort-merge join: the planner does not account for the replicated rows and might broadcast one side.
    return (
        spread(left, *keys)
        .join(spread(right, *keys).hint("merge"), keys)
        .drop("tile_row", "tile_column")
    )
