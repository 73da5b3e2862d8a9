"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve the input columns. NULL text is treated as empty, NULL ids and sources are treated as regular
values, and empty input produces empty output. When rows share an id and text, the dedup stages keep the row whose
remaining columns sort first when serialised as JSON.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from likemind.llm.documents import read_documents
from likemind.llm.exact_dedup import drop_exact_duplicates
from likemind.llm.jobs import read_training_labels
from likemind.llm.mixing import mix_sources
from likemind.llm.packing import pack_documents
from likemind.llm.quality import drop_low_quality, fit_quality_model
from likemind.llm.simhash import drop_near_duplicates
from likemind.storage import materialize_with_cleanup, release


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels`` in ``sf_dir``. No-op without labels."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (SimHash Hamming distance <= 4), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample rows to source weights 1, 2, 3, 1, ..., targeting the same total word count."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and chunk rows, then pack them into 1,024-token sequences. Repeated rows are packed separately."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs
