"""Corpus table readers and column expressions shared by the corpus operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.llm.key_filter import KeyFilter
from likemind.storage import materialize

BROADCAST_KEYS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"
ROW_KEY = "struct<doc_id: bigint, text_hash: bigint>"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: a ``quality`` label (0 or 1) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``embeddings`` table: ``vec_id`` and the ``embedding`` array."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Replace NULL with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(), F.lit(WORD)).cast("long")


def row_key() -> Column:
    """Build a composite key of id and text hash that identifies a row even if ids are NULL or duplicated."""
    # Match the stored key type exactly so that the next step can reuse the partitioning of a join on this key.
    return (
        F.struct(doc_id(), F.xxhash64("text", F.isnull("text")))
        .cast(ROW_KEY)
        .alias("row_key")
    )


def filter_kept_rows(
    docs: DataFrame, keep_flags: DataFrame, broadcast_keys: int = BROADCAST_KEYS
) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept``, deduplicated and with all their columns.

    Among rows with the same id and text, keep the one whose other columns sort first when serialized as JSON.
    ``keep_flags`` must have a :func:`row_key` and ``kept`` for every row. No text is shuffled if there are no duplicate
    rows and the dropped keys are few enough to broadcast. Otherwise a Bloom filter selects the rows that may be
    dropped or duplicated, and only those are shuffled.
    """
    affected_keys = materialize(
        keep_flags.groupBy("row_key", "kept").count().where("NOT kept OR count > 1")
    )
    n_dropped, n_duplicated = affected_keys.selectExpr(
        "count_if(NOT kept)", "count_if(count > 1)"
    ).first()
    dropped_keys = affected_keys.where("NOT kept").select("row_key")
    keyed = docs.select(row_key(), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    if not n_duplicated and n_dropped <= broadcast_keys:
        return keyed.join(F.broadcast(dropped_keys), "row_key", "left_anti").select(
            "row.*"
        )
    unaffected, candidates = KeyFilter.of(affected_keys.select("row_key")).split(keyed)
    deduped = (
        candidates.groupBy("row_key").agg(F.min_by("row", tiebreaker).alias("row"))
        if n_duplicated
        else candidates
    )
    return unaffected.union(deduped.join(dropped_keys, "row_key", "left_anti")).select(
        "row.*"
    )


def unwrap(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``new_columns``, which replace fields of the same name.

    Operators nest pass-through input columns in this struct to avoid name collisions with their working columns.
    """
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *(F.col("row").getField(name).alias(name) for name in passthrough_names),
        *(column.alias(name) for name, column in new_columns.items()),
    )
