"""End-to-end tests for the corpus pipeline."""

from collections import Counter

import numpy as np

import corpus_pipeline
from likemind.storage import materialize
from tests.llm.corpus import SCHEMA, generate_text
from tests.support import frame


def write_corpus(data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    frame(docs.sparkSession, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(
    spark, data_dir, tokenizer
):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(60)}
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = {
        doc_id: " ".join(f"{word}###" for word in generate_text(doc_id, 80).split())
        for doc_id in range(60, 80)
    }
    texts = (
        clean_texts
        | corrupted_texts
        | {80: clean_texts[1].replace("k", "K"), 81: f"{clean_texts[2]} more"}
    )
    docs = frame(
        spark,
        SCHEMA,
        [(doc_id, text, "ab"[doc_id % 5 == 0]) for doc_id, text in texts.items()],
    )
    write_corpus(
        data_dir,
        docs,
        [(doc_id, int(doc_id in clean_texts)) for doc_id in range(20, 72)],
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in output) for output in stage_outputs[:4]
    )
    assert filtered == Counter([*clean_texts, 80, 81])
    assert exact_deduped == filtered - Counter([1])
    assert near_deduped == exact_deduped - Counter([81])
    assert {mixed[doc_id] for doc_id in near_deduped if doc_id % 5 == 0} == {3}
    assert {mixed[doc_id] for doc_id in near_deduped if doc_id % 5} == {0, 1}
    decoded = Counter(
        tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in stage_outputs[4]
    )
    assert decoded == Counter(row.text for row in stage_outputs[3])
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(
        stage_outputs[4]
    )


def test_pipeline_handles_edge_case_rows(spark, odd_docs, data_dir):
    write_corpus(data_dir, odd_docs, [(None, 0), (20, 1), (21, None)])
    packed_rows = corpus_pipeline.run(spark, data_dir).where("piece = 0").collect()
    assert (
        Counter(row.doc_id for row in packed_rows).items()
        >= {(1 << 62) + 1: 3, 22: 3, 21: 6}.items()
    )
    assert not {-(1 << 62), 23, 3} & {row.doc_id for row in packed_rows}


def test_pipeline_handles_empty_input(spark, no_docs, data_dir):
    write_corpus(data_dir, no_docs, [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
