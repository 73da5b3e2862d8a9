"""Brute-force neighbourhood collaborative filtering over ratings given as ``{(user, item): rating}``."""

import numpy as np


def similarity(measure: str, profile_a: dict, profile_b: dict) -> float | None:
    """Compute the similarity between two rating profiles, rounded to nine decimals."""
    common_keys = profile_a.keys() & profile_b.keys()
    if not common_keys:
        return 1.0 if measure.endswith("_all") else None
    x, y = np.array([(profile_a[key], profile_b[key]) for key in common_keys]).T
    squared_dist = np.square(x - y).sum()
    if measure == "spearman":
        x, y = (
            (vector[:, None] > vector).sum(axis=1)
            + (vector[:, None] == vector).sum(axis=1) / 2
            for vector in (x, y)
        )
    if measure in ("pearson", "spearman"):
        value = np.corrcoef(x, y)[0, 1] if np.ptp(x) and np.ptp(y) else None
    elif measure == "cosine":
        value = x @ y / np.sqrt((x @ x) * (y @ y)) if x.any() and y.any() else None
    else:
        value = 1 / (
            1
            + {
                "euclid": squared_dist**0.5,
                "euclid_squared": squared_dist,
                "msd": squared_dist / len(x),
            }[measure.removesuffix("_all")]
        )
    return None if value is None else round(float(value), 9)


def profiles(ratings: dict, by: str) -> dict:
    """Group ratings into ``{user: {item: rating}}`` or ``{item: {user: rating}}``."""
    result = {}
    for pair, rating in ratings.items():
        entity_id, feature_id = pair if by == "user" else pair[::-1]
        result.setdefault(entity_id, {})[feature_id] = rating
    return result


def predict(
    ratings: dict,
    pair: tuple,
    by: str,
    measure: str,
    k: int | None = None,
    positive_only: bool = True,
) -> tuple:
    """Return the predicted rating for a user-item pair and the number of neighbours used."""
    profiles_by_id = profiles(ratings, by)
    entity_id, feature_id = pair if by == "user" else pair[::-1]
    neighbours = []
    for other_id, other_profile in sorted(profiles_by_id.items()):
        weight = (
            similarity(measure, profiles_by_id.get(entity_id, {}), other_profile)
            if other_id != entity_id and feature_id in other_profile
            else None
        )
        if weight is not None and (weight > 0 or not positive_only):
            neighbours.append((weight, other_profile[feature_id]))
    neighbours = sorted(neighbours, key=lambda neighbour: -neighbour[0])[:k]
    total_weight = sum(weight for weight, _ in neighbours)
    return (
        sum(weight * rating for weight, rating in neighbours) / total_weight
        if abs(total_weight) > 1e-9
        else None
    ), len(neighbours)


def predict_normalised(
    ratings: dict, pair: tuple, by: str, measure: str, k: int, z_scores: bool = False
) -> tuple:
    """Return the mean-centred or z-score prediction, clipped to [1, 5], and the number of neighbours used."""
    profiles_by_id = profiles(ratings, by)
    entity_id, feature_id = pair if by == "user" else pair[::-1]
    means = {
        key: np.mean(list(profile.values())) for key, profile in profiles_by_id.items()
    }
    stddevs = {
        key: np.std(list(profile.values())) or np.std(list(ratings.values()))
        for key, profile in profiles_by_id.items()
    }
    stddevs = stddevs if z_scores else dict.fromkeys(profiles_by_id, 1)
    candidates = [
        other_id
        for other_id in sorted(profiles_by_id)
        if other_id != entity_id and feature_id in profiles_by_id[other_id]
    ]
    weights = {
        other_id: similarity(
            measure, profiles_by_id[entity_id], profiles_by_id[other_id]
        )
        or 0
        for other_id in candidates
    }
    neighbours = [
        other_id
        for other_id in sorted(candidates, key=lambda other_id: -weights[other_id])[:k]
        if weights[other_id] > 0
    ]
    deviations = [
        (profiles_by_id[other_id][feature_id] - means[other_id]) / stddevs[other_id]
        for other_id in neighbours
    ]
    mean_deviation = (
        np.average(deviations, weights=[weights[other_id] for other_id in neighbours])
        if neighbours
        else 0
    )
    return float(
        np.clip(means[entity_id] + stddevs[entity_id] * mean_deviation, 1, 5)
    ), len(neighbours)


def recommend(ratings: dict, by: str, measure: str, n: int) -> list[tuple]:
    """Return each user's top ``n`` recommendations as ``(user, rank, item, score, n_neighbours)``."""
    result = []
    for user in sorted(profiles(ratings, "user")):
        unrated_items = (
            item for item in profiles(ratings, "item") if (user, item) not in ratings
        )
        scored = (
            (
                item,
                *predict(
                    ratings, (user, item), by, measure, positive_only=by == "user"
                ),
            )
            for item in unrated_items
        )
        top_n = sorted(
            (-round(score, 9), item, count)
            for item, score, count in scored
            if score is not None
        )[:n]
        result += [
            (user, rank, item, -score, count)
            for rank, (score, item, count) in enumerate(top_n, 1)
        ]
    return result


def make_skewed_cells(seed: int = 0) -> dict:
    """Generate sparse ratings skewed by two hot items and two heavy users."""
    rng = np.random.default_rng(seed)
    probs = np.full((36, 28), 0.07)
    probs[:, 3], probs[:, 11], probs[5], probs[20] = 0.9, 0.45, 0.9, 0.45
    ratings = {
        (int(u), int(i)): float(rng.integers(1, 6))
        for u, i in np.argwhere(rng.random(probs.shape) < probs)
    }
    return ratings | {(90, 90): 2.0}


def make_hot_item_cells(n_users: int, n_hot_items: int) -> dict:
    """Generate ratings where most users rate each hot item (negative ids) and every user rates two long-tail items."""
    rng = np.random.default_rng(n_users)
    pairs = [
        (user, -1 - item)
        for user in range(n_users)
        for item in range(n_hot_items)
        if rng.random() < 0.85
    ]
    pairs += [
        (user, 3 * (user // 4) + int(item))
        for user in range(n_users)
        for item in rng.permutation(3)[:2]
    ]
    return {
        pair: float(rng.choice([1, 4] if pair[1] < 0 else [1, 2, 3, 5]))
        for pair in pairs
    }
