"""Top-n items for all users at once, using the threshold algorithm (Fagin, Lotem and Naor 2003).

Candidates come from long lists shared by many users. Each user's lists are scanned in descending order of upper bound,
and candidates that could still enter the top n are scored exactly. A scan stops once its next entry cannot outrank
the user's n-th best item. The scan depth grows eightfold per iteration, so any depth is reached in a few iterations,
and users whose scans terminate early cost only a few rows regardless of list length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likemind.functions.numeric import Scale, clip, round_score
from likemind.operators.ordering import with_position
from likemind.operators.recommendation import top_n_per_user
from likemind.storage import materialize, materialize_with_count, release

_CELL = ["user", "item"]
_GROWTH = 8
# Fixed overhead dominates an iteration below this many entries, so scan deeper when few scans remain active.
_ENTRIES_PER_ROUND = 10_000


@dataclass(frozen=True)
class ScoreBoundLists:
    """Candidate lists. An item's score is at most the largest ``base + value`` among the user's lists containing it.

    Attributes:
        entries: List contents, as ``(list, item, value)``.
        readers: User-to-list assignments, as ``(user, list, base)``.
        scale: The range that scores are clipped to, needed if a bound can fall outside it.
    """

    entries: DataFrame
    readers: DataFrame
    scale: Scale | None = None

    def top(
        self,
        n: int,
        scored: DataFrame,
        bounded: DataFrame,
        seen: DataFrame,
        score_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return each user's top ``n`` items not in ``seen``, as ``(user, rank, item, score, n_neighbours)``.

        Ties are broken by lowest item id. ``score_fn`` adds ``score`` and ``n_neighbours`` to ``(user, item)`` pairs.
        Pairs for which the list bounds do not hold must be in ``scored``, or in ``bounded`` with their own ``bound``.
        """
        entries = self._ranked()
        active_scans = self.readers
        top_n = materialize(top_n_per_user(scored, n))
        depth = 0
        while True:
            thresholds = top_n.where(F.col("rank") == n).selectExpr(
                "user", "score AS floor", "item AS floor_item"
            )
            frontier = active_scans.join(self._frontier(entries, depth), "list").join(
                thresholds, "user", "left"
            )
            active_scans, n_active = materialize_with_count(
                frontier.where(
                    _exceeds_score_floor(self._bound(), self._lowest_tied_item())
                ).select("user", "list", "base")
            )
            if depth and not n_active:
                return top_n
            next_depth = max(
                2 * n, _GROWTH * depth, _ENTRIES_PER_ROUND // max(1, n_active)
            )
            scanned = active_scans.join(
                entries.where(F.col("position").between(depth, next_depth - 1)), "list"
            )
            candidates = scanned.select(*_CELL, self._bound().alias("bound"))
            to_score, n_to_score = materialize_with_count(
                (candidates if depth else candidates.unionByName(bounded))
                .join(thresholds, "user", "left")
                .where(_exceeds_score_floor(F.col("bound"), F.col("item")))
                .select(*_CELL)
                .distinct()
                .join(
                    seen.select(*_CELL).union(top_n.select(*_CELL)), _CELL, "left_anti"
                )
            )
            if n_to_score:
                previous = top_n
                top_n = materialize(
                    top_n_per_user(
                        top_n.drop("rank").unionByName(score_fn(to_score)), n
                    )
                )
                release(previous, to_score)
            depth = next_depth

    def _ranked(self) -> DataFrame:
        """Add each entry's ``position`` by value, plus a ``by_id`` ranking if clipping can tie different values."""
        entries = self.entries.withColumn(
            "by_id", F.explode(F.lit([False, True] if self.scale else [False]))
        )
        sort_value = F.when(~F.col("by_id"), round_score(F.col("value")))
        return materialize(
            with_position(
                materialize(entries), [sort_value.desc(), "item"], ["list", "by_id"]
            )
        )

    @staticmethod
    def _frontier(entries: DataFrame, depth: int) -> DataFrame:
        """Return the next entry by value and the next item id for each list that is not yet exhausted."""
        agg_exprs = (
            "max(if(by_id, NULL, value))",
            "max(if(by_id, NULL, item))",
            "max(if(by_id, item, NULL))",
        )
        next_entries = (
            entries.where(F.col("position") == depth)
            .groupBy("list")
            .agg(*map(F.expr, agg_exprs))
        )
        return next_entries.toDF("list", "value", "item", "next_id")

    def _bound(self) -> Column:
        return round_score(clip(F.col("base") + F.col("value"), self.scale))

    def _lowest_tied_item(self) -> Column:
        """Return the lowest possible id of an unscanned entry whose bound ties with the next entry's."""
        is_clipped = self._bound().isin(*self.scale) if self.scale else F.lit(False)
        return F.when(is_clipped, F.col("next_id")).otherwise(
            F.greatest("item", "next_id")
        )


def _exceeds_score_floor(score: Column, item: Column) -> Column:
    threshold = F.col("floor")
    return (
        threshold.isNull()
        | (score > threshold)
        | (score == threshold) & (item < F.col("floor_item"))
    )
