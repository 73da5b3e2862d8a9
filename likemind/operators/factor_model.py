"""Latent factor model backed by user and item DataFrames, with scoring, recommendation and similarity search."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.functions.geometry import DotProduct
from likemind.functions.numeric import Scale, clip, round_score
from likemind.functions.vectors import dot, norm
from likemind.operators.ordering import top_per_group
from likemind.operators.vector_index import SHARD_ROWS, IndexStore
from likemind.operators.vector_search import count_ahead, nearest, nearest_in
from likemind.sources.output import Output
from likemind.storage import file_fingerprint, is_complete


@dataclass(frozen=True)
class FactorModel:
    """Predicts ratings as ``mean + user bias + item bias + dot(user factors, item factors)``.

    Attributes:
        users: ``user``, ``factors`` and, in a biased model, ``bias``, keyed by raw id.
        items: The same columns, keyed by ``item``.
        scale: Optional range to clip predictions to.
        indexes: Optional store for reusable vector indexes. Without it, each search builds its own index.
    """

    users: DataFrame
    items: DataFrame
    mean: float = 0.0
    scale: Scale | None = None
    indexes: IndexStore | None = None

    @property
    def is_biased(self) -> bool:
        """Whether the model has bias terms."""
        return "bias" in self.users.columns

    def indexed(
        self, index_dir: str | None, shard_rows: int = SHARD_ROWS
    ) -> "FactorModel":
        """Return a copy of the model that stores its indexes in ``index_dir``, or this model if it is None.

        The directory must not be shared with another model. Each index is built on first use and rebuilt when
        the model's files change.
        """
        if index_dir is None:
            return self
        provenance = f"users {file_fingerprint(self.users)}, items {file_fingerprint(self.items)}"
        return replace(self, indexes=IndexStore(index_dir, provenance, shard_rows))

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_known``, ``item_known``, ``raw_score`` and ``prediction`` (the clipped score) columns.

        The bias and factors of an unknown user or item default to 0, so every pair gets a score.
        """

        def select_terms(df: DataFrame, axis: str) -> DataFrame:
            bias = "double(bias)" if self.is_biased else "0D"
            return df.selectExpr(
                axis, f"{bias} AS {axis}_bias", f"factors AS {axis}_factors"
            )

        dot_product = F.coalesce(dot("user_factors", "item_factors"), F.lit(0.0))
        raw_score = (
            self.mean
            + F.zeroifnull("user_bias")
            + F.zeroifnull("item_bias")
            + dot_product
        )
        return (
            pairs.join(select_terms(self.users, "user"), "user", "left")
            .join(select_terms(self.items, "item"), "item", "left")
            .select(
                *pairs.columns,
                F.col("user_factors").isNotNull().alias("user_known"),
                F.col("item_factors").isNotNull().alias("item_known"),
                raw_score.alias("raw_score"),
            )
            .withColumn("prediction", clip(F.col("raw_score"), self.scale))
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add only the ``prediction`` column."""
        return self.score(pairs).select(*pairs.columns, "prediction")

    def recommend(
        self,
        seen: DataFrame,
        n: int,
        users: DataFrame | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return ``(user, rank, item, score)`` for each user's top ``n`` items, excluding pairs in ``seen``.

        Ties are broken by lowest id. The search is exact unless ``recall`` is below 1.
        """
        return self._best("user", "item", seen, n, users, recall)

    def audiences(
        self, seen: DataFrame, n: int, items: DataFrame | None = None
    ) -> DataFrame:
        """Return ``(item, rank, user, score)`` for the top ``n`` unseen users of each of ``items`` (default: all)."""
        return self._best("item", "user", seen, n, items, 1.0)

    def _best(
        self,
        query_axis: str,
        point_axis: str,
        seen: DataFrame,
        n: int,
        targets: DataFrame | None,
        recall: float,
    ) -> DataFrame:
        queries, points = (
            (self.users, self.items)
            if query_axis == "user"
            else (self.items, self.users)
        )
        if targets is not None:
            queries, seen = (
                df.join(targets, query_axis, "left_semi") for df in (queries, seen)
            )
        query = point = F.col("factors").cast("array<double>")
        if self.is_biased:
            # Append two dimensions so that the dot product includes the mean and both biases.
            query = F.concat(query, F.array(F.lit(1.0), F.col("bias") + self.mean))
            point = F.concat(point, F.array(F.col("bias"), F.lit(1.0)))
        search = _make_search_function(
            points.select(point_axis, point),
            DotProduct(*(self.scale or ())),
            self.indexes,
            point_axis,
        )
        excluded = seen.select(query_axis, point_axis).toDF("query", "point").distinct()
        top_n = search(
            queries.select(query_axis, query).toDF("query", "vector"),
            k=n,
            excluded=excluded,
            recall=recall,
        )
        return top_n.withColumn("score", round_score(F.col("score"))).toDF(
            query_axis, "rank", point_axis, "score"
        )

    def ranks(self, pairs: DataFrame, seen: DataFrame) -> DataFrame:
        """For each known, unseen pair, return the item's ``rank`` among the user's ``n_candidates`` unseen items."""
        if self.is_biased:
            raise ValueError("ranks are defined for models without biases")
        points = self.items.select("item", "factors").toDF("point", "vector")
        excluded = (
            seen.select("user", "item")
            .toDF("query", "point")
            .distinct()
            .join(points.select("point"), "point")
        )
        targets = (
            pairs.join(self.users.selectExpr("user", "factors AS vector"), "user")
            .join(self.items, "item")
            .select("user", "item", "vector", round_score(dot("vector", "factors")))
            .toDF("query", "point", "vector", "floor")
        )
        return (
            count_ahead(targets, points, DotProduct(), excluded)
            .join(
                excluded.groupBy("query").agg(F.count("*").alias("n_seen")),
                "query",
                "left",
            )
            .select(
                "query",
                "point",
                self.items.count() - F.zeroifnull("n_seen"),
                F.col("n_ahead") + 1,
            )
            .toDF("user", "item", "n_candidates", "rank")
        )

    def save(self, path: str, provenance: str = "") -> "FactorModel":
        """Write the model to ``path`` and return a copy backed by the saved files.

        ``provenance`` identifies the training data. It is cleared first and written last as a commit marker,
        so :meth:`load_if_saved` never loads a partially written model.
        """
        spark = self.users.sparkSession
        output = Output(spark, path)
        header = spark.range(1, numPartitions=1).select(
            F.lit(self.mean).alias("mean"),
            F.lit(self.scale and list(self.scale)).cast("array<double>").alias("scale"),
        )
        if is_complete(spark, output.path("header")):
            output.table(
                "header", header.withColumn("provenance", F.lit(None).cast("string"))
            )
        users, items = output.tables(users=self.users, items=self.items)
        output.table("header", header.withColumn("provenance", F.lit(provenance)))
        return replace(self, users=users, items=items)

    @classmethod
    def load_if_saved(
        cls, spark: SparkSession, path: str, provenance: str | None = None
    ) -> "FactorModel | None":
        """Load the model, or return None if it is missing, incomplete or does not match the given ``provenance``."""
        if not is_complete(spark, f"{path}/header"):
            return None
        header = spark.read.parquet(f"{path}/header").first()
        if header.provenance is None or provenance not in (None, header.provenance):
            return None
        users = spark.read.parquet(f"{path}/users")
        items = spark.read.parquet(f"{path}/items")
        return cls(users, items, header.mean, header.scale and tuple(header.scale))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        """Load a model written by :meth:`save`."""
        model = cls.load_if_saved(spark, path)
        if model is None:
            raise FileNotFoundError(f"no completely saved factor model in {path}")
        return model


def similar_items(
    items: DataFrame,
    n: int,
    targets: DataFrame | None = None,
    *,
    itself_first: bool = False,
    recall: float = 1.0,
    indexes: IndexStore | None = None,
) -> DataFrame:
    """Return ``(item, rank, similar, similarity)`` for each item's ``n`` nearest neighbours, including itself.

    Neighbours are ranked by cosine similarity of ``factors``. If ``targets`` is given, only those items are queried.
    A zero vector has similarity 0 to every item. ``itself_first`` always ranks the item itself first with
    similarity 1, even if its vector is zero or has duplicates. A ``recall`` below 1 makes the search approximate.
    """
    unit_vector = F.transform(
        "factors", lambda value: F.coalesce(F.try_divide(value, "length"), F.lit(0.0))
    )
    normalized = items.withColumn("length", F.explode(F.array(norm("factors")))).select(
        "item", unit_vector
    )
    queries = (
        normalized if targets is None else normalized.join(targets, "item", "left_semi")
    )
    search = _make_search_function(normalized, DotProduct(-1, 1), indexes, "direction")
    top_n = search(queries.toDF("query", "vector"), k=n, recall=recall)
    if itself_first:
        self_matches = queries.selectExpr(
            "item AS query", "0 AS rank", "item AS point", "1D AS score"
        )
        top_n = top_per_group(
            top_n.where("query != point").unionByName(self_matches),
            ["query"],
            ["rank"],
            n,
        )
    return top_n.withColumn("score", round_score(F.col("score"))).toDF(
        "item", "rank", "similar", "similarity"
    )


def _make_search_function(
    vectors: DataFrame, geometry: DotProduct, indexes: IndexStore | None, name: str
) -> Callable:
    points = vectors.toDF("point", "vector")
    if indexes is None:
        return partial(nearest, points=points, geometry=geometry)
    return partial(nearest_in, indexes.get(f"{name}s", points, geometry))
