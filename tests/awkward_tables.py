"""Synthetic test tables that mix valid rows with nulls, duplicates, ties, boundary values and malformed text."""

from datetime import datetime
from math import inf, nan

import numpy as np

from tests.support import write_table

IDS = [-(2**63), -7, 0, 1, 2, 3, 4, 5, 6, 2**40, 2**63 - 1]
TIMESTAMPS = [datetime(2024, month, 1) for month in (1, 6, 12)]


def write_input_tables(data_dir: str) -> None:
    """Write every input table to ``data_dir``."""
    for table_factory in (
        movie_ratings,
        rating_requests,
        joke_rating_lines,
        book_rating_lines,
        article_events,
        article_shares,
        saved_factors,
        screenings,
        scored_cases,
        training_logs,
        labelled_images,
        image_classes,
    ):
        write_table(data_dir, table_factory.__name__, table_factory())


def draw(n_rows: int, *choices) -> list[tuple]:
    """Generate ``n_rows`` reproducible rows, sampling each column from its list of choices."""
    rng = np.random.default_rng(n_rows)
    return [
        tuple(options[rng.integers(len(options))] for options in choices)
        for _ in range(n_rows)
    ]


def movie_ratings():
    ratings = [1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0, 5.0, None, nan, inf, 0.5]
    constant_rater = [(77, item, 3.0) for item in (1, 2, 3)]
    isolated_user = [(78, 999, 5.0)]
    null_row = [()]
    return (
        draw(170, [*IDS, None], [*IDS, 7, 8, None], ratings, [*TIMESTAMPS, None])
        + constant_rater
        + isolated_user
        + null_row
    )


def rating_requests():
    pairs = draw(120, [*IDS, 77, 78, 555, None], [*IDS, 999, 555, None])
    return [
        (request_id, *pair, TIMESTAMPS[0]) for request_id, pair in enumerate(pairs)
    ] * 2


def joke_rating_lines():
    fields = draw(60, range(9), ["1", "02", "3", "4", "5"], [99, 0, -10, 3.25, "-0.0"])
    valid_lines = [f" {user}\t{joke}  {rating}" for user, joke, rating in fields] + [
        "50 60 1",
        "51 61 99.00",
    ]
    invalid_lines = [
        "",
        "user item rating",
        "1 2",
        "1 2 3 4",
        "1 2 10.5",
        "1 2 1e1",
        "1 2 3\n",
        "1 2 .5",
        "٣ 2 1",
    ]
    return enumerate([*valid_lines, *invalid_lines, "1" * 19 + " 2 3"])


def book_rating_lines():
    fields = draw(200, range(9), [b"a", b"A", b'"a;b"', b"\xe9", b"a "], range(11))
    valid_lines = [b"%d;%s;%d" % line for line in fields] + [
        b'"1";"x";"7"',
        b"1;\x85\r;7",
    ]
    return enumerate(
        [
            *valid_lines,
            b"",
            b'1;"x;7',
            b"1;;7",
            b'1;"";7',
            b"1;x;07",
            b"1;x;11",
            b"1;x;7;",
            b"1;x;7\n",
        ]
    )


def article_events():
    event_types = [
        "VIEW",
        "VIEW",
        "LIKE",
        "BOOKMARK",
        "FOLLOW",
        "COMMENT CREATED",
        "view",
        "LIKE ",
        "",
        None,
    ]
    return draw(150, [*IDS, 50, None], [*IDS, None], event_types, TIMESTAMPS)


def article_shares():
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "\U0001f642",
        "￮",
        '"',
        "#",
    ]
    untitled = (50, "CONTENT SHARED", TIMESTAMPS[0])
    return [
        *draw(
            30,
            IDS,
            ["CONTENT SHARED"] * 3 + ["CONTENT REMOVED"],
            TIMESTAMPS,
            texts,
            texts,
        ),
        untitled,
    ]


def saved_factors():
    rng = np.random.default_rng(0)
    for entity_kind, rank in (
        ("user", 50),
        ("movie", 50),
        ("person", 20),
        ("article", 20),
    ):
        valid_vectors = [[value] * rank for value in (0.0, 0.5, 0.5, -1.0)] + (
            rng.integers(-4, 5, (12, rank)) / 8
        ).tolist()
        invalid_vectors = [[nan] * rank, [None] * rank, [1.0], [], [inf] * rank]
        for entity_id, vector in zip(
            [*IDS, *range(70, 90)], valid_vectors + invalid_vectors
        ):
            yield entity_id, entity_kind, {3: None, 4: nan}.get(
                entity_id, entity_id % 3 / 4
            ), vector


def screenings():
    bmi = [20.0, 30.0] * 4 + [nan]
    age = [30] * 9 + [None]
    measurements = draw(
        70,
        [0, 1],
        [90, 140, 140],
        [70],
        [0, 20],
        [0, 1500],
        bmi,
        [0.1],
        age,
        [0, 0, 0, 1, 1, 2, None],
    )
    return [(screening_id, *row) for screening_id, row in enumerate(measurements, -5)]


def scored_cases():
    valid_probs = [[0.5, 0.5], [0.2, 0.8], [1.0, 0.0], [1.0, -0.0], [0.3, 0.3, 0.3]]
    invalid_probs = [[nan, 0.5], [0.5, None], [2.0, 0.0], [], None]
    cases = draw(
        200,
        [1],
        ["a", "A", ""],
        ["train", "test"],
        [0, 1, 2, -1, None],
        valid_probs + invalid_probs,
    )
    return [*cases, (2, "one class", "test", 1, [0.9, 0.1])]


def training_logs():
    metrics = draw(40, *[[0.5, 0.7, 0.9, 0.0, None, nan, inf]] * 4)
    logs = [
        (f"run {i % 4}", i * 3_000 - 20_000, *values)
        for i, values in enumerate(metrics)
    ]
    return [*logs, *logs[::3], ("never validated", 0, 1.0, 0.1, nan, nan)]


def labelled_images():
    valid_pixels = [
        *np.random.default_rng(0).integers(0, 256, (8, 3072)).tolist(),
        [0] * 3072,
    ]
    invalid_pixels = [[256] * 3072, [None] + [1] * 3071, [1], [], None]
    heights, channels = [32] * 9 + [0], [3] * 9 + [1]
    images = draw(
        50,
        ["train", "test", "Test"],
        heights,
        [32],
        channels,
        valid_pixels + invalid_pixels,
        [5, 2, 9, 4, None],
    )
    return [(image_id, *image) for image_id, image in enumerate(images)]


def image_classes():
    return [
        (n, f"class {n}", 0.25, np.random.default_rng(n).normal(0, 0.05, 3072).tolist())
        for n in (9, 2, 5)
    ]
