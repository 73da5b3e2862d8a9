"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from likemind.storage import materialize
from tests.support import collect_stage_metrics

SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CLASHING_NAMES = (
    "row row_key number hash size score draw copies rate target weight position length piece ids offset shard slot "
    "group fingerprint count root page quality is_good salt terms known"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa te vé zu bri".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(f"{word}." if rng.random() < 0.1 else word for word in words)


def make_high_entropy_docs(spark: SparkSession) -> DataFrame:
    """Build 4,000 texts of 2,560 hex digits that compress poorly in a shuffle. Every 40th duplicates the previous one."""
    digests = "transform(sequence(1, 20), part -> sha2(concat(id - int(id % 40 = 1), ':', part), 512))"
    return materialize(
        spark.range(0, 4_000, 1, 4).selectExpr(
            "id AS doc_id", f"array_join({digests}, '') AS text"
        )
    )


def shuffle_write_ratio(spark: SparkSession, action: Callable) -> float:
    """Return an action's shuffle write bytes divided by the total text size of :func:`make_high_entropy_docs`."""
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    ) / (4_000 * 2_560)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def nulls_first(value) -> tuple:
    return value is not None, value


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "oNE",
    "two  words\n",
    "É and é are not the same",
    "é and é are not the same",
    "no break   em\u0085 space 　\n\n  漢字 🙂 ▁ nul\x00byte it's we'll  \n",
    "a special <|endoftext|> token",
    "x" * 3_000,
]
EDGE_CASE_ROWS = [
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    (-(1 << 62), generate_text(1, 200), None),
    ((1 << 62) + 1, generate_text(1, 200).upper().replace("É", "é"), None),
    (None, generate_text(2, 150), "a"),
    (None, generate_text(3, 150), "b"),
    (20, generate_text(4, 120), "a"),
    (20, generate_text(4, 120), "a"),
    (21, generate_text(5, 90), "b"),
    (21, generate_text(6, 90), "Z"),
    (22, generate_text(7, 400), "é"),
    (23, generate_text(7, 400) + " end", "é"),
    (24, None, "empty"),
    (25, generate_text(8, 30_000), "a"),
]
