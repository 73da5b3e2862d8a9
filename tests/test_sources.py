"""Tests for file I/O: CSV, malformed records, job outputs and the upsert table."""

import csv
import io
import os
import random
from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from likemind.plans import articles, jokes, movie_ratings
from likemind.sources.delimited import read_csv, write_csv
from likemind.sources.lines import read_lines
from likemind.sources.output import Output
from likemind.sources.tables import read_table
from likemind.sources.upserts import UpsertTable
from likemind.storage import (
    exists,
    fingerprint,
    materialize,
    materialize_with_cleanup,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support import frame, rows, collect_stage_metrics, write_table


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    tokens = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\x00",
        "é\U0001f642",
        "null",
    ]
    texts = [None, *("".join(parts) for parts in product(tokens, repeat=3))]
    df = frame(
        spark,
        "n long, first string, last string",
        [(n, text, text) for n, text in enumerate(texts)],
    )
    write_csv(df, output_dir)
    assert rows(read_csv(spark, output_dir, df.schema, multi_line=True)) == rows(df)


def test_earliest_title_is_selected_with_microsecond_precision(spark, data_dir):
    shares = [
        (1, "CONTENT SHARED", datetime(2024, 1, 1, microsecond=n), title)
        for n, title in enumerate("za", 1)
    ]
    write_table(data_dir, "article_shares", shares)
    assert rows(articles.article_catalogue_ingest(spark, data_dir)) == [
        (1, "z", 2, 2, None)
    ]


def test_rating_files_are_read_by_position_and_invalid_rows_are_quarantined(
    spark, data_dir, output_dir
):
    # Synthetic file with deliberately invalid rows.
    Path(data_dir, "a.csv").write_text(
        "who,what,stars,when\n9007199254740993,2,4.5,x\n,2,3\n1,2,NaN\n1,2,7\nx,2,3\n"
    )
    for _ in range(2):
        validated_df = movie_ratings.load_rating_files(spark, data_dir, output_dir)
    assert validated_df.count() == 5
    assert rows(spark.read.parquet(f"{output_dir}/ratings")) == [
        (9007199254740993, 2, 4.5)
    ]
    quarantined_rows = rows(spark.read.parquet(f"{output_dir}/quarantine"))
    assert [row[3] for row in quarantined_rows] == [
        "missing_id",
        "missing_id",
        "missing_rating",
        "off_scale",
    ]
    assert [row[4] for row in quarantined_rows] == [
        [None, "2", "3"],
        ["x", "2", "3"],
        ["1", "2", "NaN"],
        ["1", "2", "7"],
    ]


def test_joke_files_load_with_or_without_a_header(spark, data_dir, output_dir):
    Path(data_dir, "a.dat").write_text("user\titem\trating\n1\t\t5\t-9.5\n")
    Path(data_dir, "b.dat").write_text("  2 5 99\n3 5 0 \n")
    parsed_df = jokes.joke_ratings_ingest(spark, data_dir, output_dir, text_files=True)
    assert [row[1] for row in rows(parsed_df)] == ["rejected", "ok", "not_rated", "ok"]
    assert rows(spark.read.parquet(f"{output_dir}/ratings")) == [
        (2, 1, 5, -9.5),
        (4, 3, 5, 0.0),
    ]
    assert rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        (1, "user\titem\trating")
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, data_dir, configure):
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    Path(data_dir, "a.txt").write_text("\n".join(map(str, range(1, 501))))
    assert rows(read_lines(spark, data_dir)) == [(n, str(n)) for n in range(1, 501)]


def test_unknown_event_types_are_quarantined_with_all_columns(
    spark, data_dir, output_dir
):
    timestamp = datetime(2024, 1, 1)
    write_table(
        data_dir,
        "article_events",
        [
            (1, 2, event_type, timestamp, "agent")
            for event_type in ("VIEW", "view", None)
        ],
    )
    write_table(data_dir, "article_shares", [(1, "CONTENT SHARED", timestamp, "title")])
    assert rows(articles.article_implicit_ratings(spark, data_dir, output_dir)) == [
        (2, 1, "title", 1.0, 15.0)
    ]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        "event_type", "user_agent"
    )
    assert rows(quarantined_df) == [(None, "agent"), ("view", "agent")]


def test_rerun_overwrites_tables_and_preserves_other_files(spark, output_dir):
    Output(spark, output_dir).table("numbers", spark.range(3))
    Path(output_dir, "notes.txt").write_text("keep")
    assert rows(Output(spark, output_dir).table("numbers", spark.range(1))) == [(0,)]
    assert sorted(os.listdir(output_dir)) == ["notes.txt", "numbers"]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_upsert_handles_replays_snapshots_and_partial_writes(spark, output_dir):
    table = UpsertTable(spark, output_dir, ["key"], snapshot_every=2)
    changes_by_version = [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)]]
    for version in (0, 1, 1, 2, 3, 0):
        table.upsert(
            frame(spark, "key string, value int", changes_by_version[version]), version
        )
    Path(output_dir, "changes=4").mkdir()
    assert rows(table.read()) == [("a", None), ("b", 4), ("c", 3)]
    assert rows(table.read(before=1)) == [("a", 1), ("b", 1)]
    assert table.latest_version() == 3
    assert not any("changes=0" in path for path in table.read().inputFiles())


def test_only_scratch_tables_are_released(spark, output_dir):
    spark.range(3).write.parquet(output_dir)
    source_df = spark.read.parquet(output_dir)
    retained_df = materialize(spark.range(3))
    released_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_df = materialize(source_df)
    release(source_df, retained_df.select("id"), released_df)
    paths = [
        Path(df.inputFiles()[0].removeprefix("file://"))
        for df in (source_df, retained_df, released_df, scoped_df)
    ]
    assert [path.exists() for path in paths] == [True, True, False, False]


def test_fingerprint_ignores_row_order_but_not_duplicates_or_settings(spark):
    df = spark.range(5)
    fingerprints = [
        fingerprint(df),
        fingerprint(df.union(df).union(df)),
        fingerprint(df, "other settings"),
    ]
    assert fingerprint(df.repartition(3)) == fingerprints[0]
    assert len(set(fingerprints)) == 3


def test_unparseable_value_is_quarantined_with_raw_text(spark, data_dir, output_dir):
    Path(data_dir, "ratings.csv").write_text("user,movie,stars\n1,2,four\n")
    movie_ratings.load_rating_files(spark, data_dir, output_dir)
    assert rows(spark.read.parquet(f"{output_dir}/quarantine")) == [
        (1, 2, None, "missing_rating", ["1", "2", "four"])
    ]


@pytest.mark.parametrize(("split_bytes", "batch_lines"), [(700, 10_000), (5_000, 3)])
def test_multiline_csv_is_read_in_parallel(
    spark, data_dir, configure, split_bytes, batch_lines
):
    rng = random.Random(split_bytes)
    tokens = ["a", "é", ",", '"', "\n", "\r\n", "\r", '",\n"', "\n\n", " "]
    records = [
        (n, *("".join(rng.choices(tokens, k=rng.randint(1, 12))) for _ in "ab"))
        for n in range(600)
    ]
    records += [(600, "a line\n" * 1_500, 'a 5" disk'), (601, "no end", "of line")]
    csv.writer(buffer := io.StringIO()).writerows(
        [("n", "two\nlines", "b"), *records[:300], [], *records[300:]]
    )
    Path(data_dir, "a.csv").write_bytes(
        buffer.getvalue().replace('"a 5"" disk"', 'a 5" disk').rstrip().encode()
    )
    Path(data_dir, "b.csv").write_bytes(b'n,a,b\r700,"old\rends",\r')
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
        }
    )
    actual = []
    read_input = partial(
        read_csv, spark, data_dir, "n int, a string, b string", multi_line=True
    )
    stages = collect_stage_metrics(spark, lambda: actual.extend(rows(read_input())))
    assert actual == [*records, (700, "old\rends", None)]
    assert (
        min(stages, key=lambda stage: stage.stageId()).numTasks()
        >= 20_000 / split_bytes
    )


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    intermediate_dfs = []
    result_df = materialize_with_cleanup(
        lambda: intermediate_dfs.append(materialize(spark.range(3)))
        or intermediate_dfs[0].where("id > 0")
    )
    assert rows(result_df) == [(1,), (2,)]
    assert not any(exists(spark, path) for path in intermediate_dfs[0].inputFiles())
