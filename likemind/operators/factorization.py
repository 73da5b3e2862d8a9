"""Fit latent factor models to ratings using the ALS solver in :mod:`likemind.operators.least_squares`."""

import math
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likemind.functions.hashing import DEFAULT_SEED
from likemind.functions.numeric import Scale
from likemind.functions.ridge import SvdppItemRidge, SvdppUserRidge, Ridge
from likemind.operators.factor_model import FactorModel
from likemind.operators.interactions import CONFIDENCE_PER_STRENGTH
from likemind.operators.least_squares import AXES, CHUNK_CELLS, BlockedCells
from likemind.operators.ratings import global_mean
from likemind.session import run_concurrently
from likemind.storage import materialize


@dataclass(frozen=True)
class Settings:
    """Hyperparameters and solver settings for fitting a factor model.

    Attributes:
        iterations: Maximum number of iterations. Training stops early once an iteration's relative improvement
            in the regularised loss is below ``tolerance``.
        penalty: Ridge penalty, scaled by the user's or item's rating count (Zhou et al. 2008) unless ``flat_penalty``.
        bias_damping: Penalty on bias terms. Acts like this many extra observations of 0, shrinking the biases of
            ids with few ratings.
        chunk_cells: Rating count above which a user or item is aggregated across several tasks. Does not affect
            the model.
        relaxation: Together with ``gradient_steps``, controls the vector update in a half-step; see :class:`Ridge`.
        implicit_damping: Penalty multiplier for the SVD++ implicit factors. They are summed over all of a user's
            items, so they overfit under the base penalty.
    """

    factors: int = 50
    iterations: int = 100
    penalty: float = 0.1
    seed: int = DEFAULT_SEED
    tolerance: float = 2e-3
    flat_penalty: bool = False
    bias_damping: float = 3.0
    chunk_cells: int = CHUNK_CELLS
    relaxation: float = 1.3
    gradient_steps: int = 3
    implicit_damping: float = 10.0

    def sized(self, factors: int, seed: int) -> "Settings":
        """Return a copy with the given number of factors and seed."""
        return replace(self, factors=factors, seed=seed)

    def ridge(self, kind: type[Ridge] = Ridge, **options: bool | float) -> Ridge:
        """Build the ridge regression that each half-step solves."""
        step_options = {
            "relaxation": self.relaxation,
            "gradient_steps": self.gradient_steps,
        }
        return kind(
            self.factors,
            float(self.penalty),
            self.flat_penalty,
            **step_options,
            **options
        )


IMPLICIT_SETTINGS = Settings(
    factors=20, iterations=50, penalty=0.1, tolerance=0, flat_penalty=True
)
NONNEGATIVE_SETTINGS = Settings(factors=15, penalty=0.06, relaxation=1.5)


def fit_biased(
    cells: DataFrame, scale: Scale, settings: Settings = Settings()
) -> FactorModel:
    """Fit a global mean, biases and factors to explicit ratings (Koren, Bell and Volinsky 2009).

    Each half-step solves for biases and factors jointly. Centred ratings are divided by a quarter of the scale's
    range, so the same penalty works for both five-star and -10..10 ratings.
    """
    mean, centred = _centre_ratings(cells, scale)
    vectors = _run_als(
        centred,
        dict.fromkeys(AXES, settings.ridge(bias_penalty=settings.bias_damping)),
        settings,
    )
    return _build_biased_model(*vectors, settings.factors, mean, scale)


def fit_with_implicit_feedback(
    cells: DataFrame, scale: Scale, settings: Settings = Settings()
) -> FactorModel:
    """Fit a biased model in which a user's vector also reflects which items they rated (SVD++, Koren 2008).

    The returned user ``factors`` already include the implicit term: ``own_factors`` plus the sum of the rated items'
    ``implicit_factors`` divided by the square root of their count. The penalty is always scaled by rating count.
    """
    (mean, centred), n_factors = _centre_ratings(cells, scale), settings.factors
    make_solver = partial(
        replace(settings, flat_penalty=False).ridge, bias_penalty=settings.bias_damping
    )
    solvers = {
        "user": make_solver(SvdppUserRidge),
        "item": make_solver(SvdppItemRidge, damping=settings.implicit_damping),
    }
    users, items = _run_als(centred, solvers, settings)
    aux_factors = F.slice("vector", n_factors + 2, n_factors)
    users = users.withColumn(
        "own_factors",
        F.transform(aux_factors, lambda x: x / F.sqrt(F.element_at("vector", -1))),
    )
    return _build_biased_model(
        users, items.withColumn("implicit_factors", aux_factors), n_factors, mean, scale
    )


def fit_nonnegative(
    cells: DataFrame, settings: Settings = NONNEGATIVE_SETTINGS
) -> FactorModel:
    """Fit a non-negative matrix factorisation (NMF) to the observed ratings, without a mean or biases."""
    return FactorModel(*_factorise(cells, settings, nonnegative=True))


def fit_implicit(
    strengths: DataFrame,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
) -> FactorModel:
    """Fit an implicit-feedback ALS model to interaction strengths (Hu, Koren and Volinsky 2008).

    Unobserved pairs have preference 0 and confidence 1. Observed pairs have preference 1 and confidence
    ``max(alpha * rating, 1)``.
    """
    return FactorModel(
        *_factorise(_to_confidences(strengths, alpha), settings, implicit=True)
    )


def fold_in_users(
    strengths: DataFrame,
    items: DataFrame,
    settings: Settings = IMPLICIT_SETTINGS,
    alpha: float = CONFIDENCE_PER_STRENGTH,
) -> DataFrame:
    """Return ``(user, n_items, factors)``, minimising the :func:`fit_implicit` loss with ``items`` held fixed.

    Interactions with items that have no factors are ignored. Users with no remaining interactions are omitted.
    """
    cells = materialize(
        _to_confidences(strengths, alpha).join(items, "item", "left_semi")
    )
    blocked = BlockedCells(
        cells, chunk_cells=settings.chunk_cells, width=settings.factors
    )
    user_vectors = blocked.solve("user", settings.ridge(implicit=True), items)
    return (
        cells.groupBy("user")
        .count()
        .join(user_vectors, "user")
        .toDF("user", "n_items", "factors")
    )


def _to_confidences(strengths: DataFrame, alpha: float) -> DataFrame:
    return strengths.select(
        *AXES, F.greatest(alpha * F.col("rating"), F.lit(1.0)).alias("rating")
    )


def _rating_unit(scale: Scale) -> float:
    return (scale[1] - scale[0]) / 4


def _centre_ratings(cells: DataFrame, scale: Scale) -> tuple[float, DataFrame]:
    mean = global_mean(cells)
    mean = sum(scale) / 2 if mean is None else mean
    return mean, cells.select(
        *AXES, ((F.col("rating") - mean) / _rating_unit(scale)).alias("rating")
    )


def _build_biased_model(
    users: DataFrame, items: DataFrame, n_factors: int, mean: float, scale: Scale
) -> FactorModel:
    """Build a model on the original scale, multiplying biases by the rating unit and factors by its square root."""
    multiplier = math.sqrt(_rating_unit(scale))

    def rescale(vectors: DataFrame) -> DataFrame:
        bias = (F.col("vector")[n_factors] * _rating_unit(scale)).alias("bias")
        df = (
            vectors.withColumn("factors", F.slice("vector", 1, n_factors))
            .select("*", bias)
            .drop("vector")
        )
        factor_cols = [name for name in df.columns if name.endswith("factors")]
        return materialize(
            df.withColumns(
                {
                    name: F.transform(name, lambda x: x * multiplier)
                    for name in factor_cols
                }
            )
        )

    return FactorModel(
        *run_concurrently(users.sparkSession, rescale, (users, items)), mean, scale
    )


def _factorise(
    cells: DataFrame, settings: Settings, **options: bool
) -> list[DataFrame]:
    """Run ALS and return the ``(user, factors)`` and ``(item, factors)`` DataFrames."""
    vectors = _run_als(cells, dict.fromkeys(AXES, settings.ridge(**options)), settings)
    return [df.withColumnRenamed("vector", "factors") for df in vectors]


def _run_als(
    cells: DataFrame, solvers: dict[str, Ridge], settings: Settings
) -> list[DataFrame]:
    blocked = BlockedCells(
        cells, settings.seed, settings.chunk_cells, solvers["user"].width
    )
    return blocked.alternate(solvers, settings.iterations, settings.tolerance)
