"""Tests for readers, table storage and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from moodtide.jobs.monitor import run_monitor
from moodtide.jobs.report import AppendOnlyQueryFrequency
from moodtide.operators.posts import filter_by_time_range
from moodtide.options import DAY_MS
from moodtide.plans.inputs import Inputs, Sources
from moodtide.plans.reports import sentiment_report
from moodtide.schemas import QUERY_FREQUENCY
from moodtide.sources.jdbc import JdbcTable
from moodtide.sources.readers import FILE_FORMATS, read_table
from moodtide.sources.session import settings
from moodtide.sources.tables import KeyedTable, PartitionedTable, Table
from moodtide.sources.time_layout import DAY_PARTITION_COLUMN, PostsByDay, id_partition
from moodtide.sources.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    release,
    shared_folder,
    temporary_steps,
)
from tests.examples import POSTS
from tests.support import (
    START_MS,
    assert_rows_equal,
    from_epoch_ms,
    create_df,
    make_post,
    collect_rows,
    table,
    terms,
)

SCHEMA = "value STRING, id BIGINT"


@pytest.mark.parametrize("source", FILE_FORMATS)
def test_reads_posts_from_each_file_format(spark, work_dir, source):
    table(spark, "posts", POSTS).write.format(source).save(work_dir)
    assert collect_rows(read_table(spark, "posts", work_dir, source)) == POSTS


def test_appends_accumulate_and_are_idempotent_per_token(spark, work_dir):
    target = Table(spark, work_dir, SCHEMA)
    assert collect_rows(target.read()) == []
    target.append(create_df(spark, [("a", 1)], SCHEMA), "first")
    snapshot = target.read()
    assert collect_rows(
        target.append(create_df(spark, [("again", 1)], SCHEMA), "first")
    ) == [("a", 1)]
    target.append(create_df(spark, [(2, "b")], "id INT, value STRING"))
    assert collect_rows(Table(spark, work_dir, SCHEMA).read()) == [("a", 1), ("b", 2)]
    assert collect_rows(snapshot) == [("a", 1)]


def test_write_with_failed_task_is_not_committed(spark, work_dir):
    target = Table(spark, work_dir, SCHEMA).start_from(
        create_df(spark, [("a", 1)], SCHEMA)
    )
    failing_df = spark.range(0, 100, 1, 4).withColumn(
        "value", F.when(F.col("id") == 99, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        target.append(
            failing_df.withColumn("value", F.coalesce("value", F.lit("x"))), "retry"
        )
    assert collect_rows(target.read()) == [("a", 1)]
    assert not target.has_token("retry")


def test_upserts_and_deletes_match_dict_model_across_compactions(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER_UPSERTS", 3)
    target, expected = KeyedTable(spark, work_dir, SCHEMA, ["id"]), {}
    for step in range(6):
        changes = [
            (f"v{step}" if key % 4 else None, key, (key + step) % 3 == 0)
            for key in range(step, step + 5)
        ]
        target.upsert(
            create_df(spark, changes, f"{SCHEMA}, deleted BOOLEAN"), f"step {step}"
        )
        expected |= {key: (value, deleted) for value, key, deleted in changes}
        live_rows = [
            (key, value) for key, (value, deleted) in expected.items() if not deleted
        ]
        assert collect_rows(target.read(), "id", "value") == live_rows
    assert len(list(Path(work_dir).glob("*-whole-*"))) == 2

    target.upsert(create_df(spark, [("replayed", 1)], SCHEMA), "step 1")
    assert collect_rows(target.read(), "id", "value") == live_rows


def test_small_upserts_keep_directory_count_bounded_without_rewriting_large_table(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_AFTER_UPSERTS", 3)
    monkeypatch.setattr(KeyedTable, "KEPT_VERSIONS", 2)
    target = KeyedTable(spark, work_dir, SCHEMA, ["id"])
    target.start_from(
        spark.range(20_000).withColumn("value", F.md5(F.col("id").cast("string")))
    )
    for step in range(24):
        target.upsert(
            create_df(
                spark, [("new", step, step % 2 == 1)], f"{SCHEMA}, deleted BOOLEAN"
            ),
            f"step {step}",
        )
        assert len(list(Path(work_dir).glob("write=*"))) <= 8
    target.upsert(create_df(spark, [("replayed", 0)], SCHEMA), "step 0")
    assert collect_rows(target.read().filter("id < 24")) == [
        ("new", step) for step in range(0, 24, 2)
    ]
    assert [path.name[:16] for path in Path(work_dir).glob("*-whole-*")] == [
        "write=0000000001"
    ]


def test_partitioned_table_compacts_fragmented_partitions_and_cleans_up_only_own_writes(
    spark, work_dir, monkeypatch
):
    monkeypatch.setattr(PartitionedTable, "MAX_PARTS_PER_SLICE", 3)
    previous_run, target = (
        PartitionedTable(spark, work_dir, SCHEMA, F.length("value")) for _ in range(2)
    )
    expected = [("a", -1), ("bb", -1), (None, -1)]
    previous_run.append(create_df(spark, expected, SCHEMA))
    for step in range(7):
        target.append(create_df(spark, [("a", step)], SCHEMA), f"step {step}")
        expected.append(("a", step))
    target.free()
    target.append(create_df(spark, [("replayed", 0)], SCHEMA), "step 0")
    assert_rows_equal(target.read().drop("slice"), expected)
    assert collect_rows(target.read([2, None])) == [("bb", -1, 2), (None, -1, None)]
    (orphaned_dir,) = target.unused_folders()
    assert (
        "write=0000000001" in orphaned_dir
        and len(list(Path(work_dir).glob("*/slice=1"))) <= 4
    )


def test_id_partitions_are_narrow_for_small_ids_and_bounded_in_count(spark):
    ids = create_df(
        spark, [(0,), (500_000,), (5_000_000,), (2**63 - 1,), (-(2**63),)], "id BIGINT"
    )
    first, second, third, *extremes = (
        value for (value,) in collect_rows(ids.select(id_partition(F.col("id"))))
    )
    assert first == second < third and max(extremes) < 10_000


def test_temporary_steps_cleans_up_only_results_materialized_in_scope(spark, work_dir):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    spark.range(3).write.parquet(work_dir)
    input_df = spark.read.parquet(work_dir)
    retained_df = materialize(spark.range(3))
    with temporary_steps():
        temp_df = materialize(input_df)
    release(input_df)
    assert exists(input_df) and exists(retained_df) and not exists(temp_df)
    release(retained_df)
    assert not exists(retained_df)


def test_day_partitioning_preserves_rows_and_prunes_partitions(spark, work_dir):
    timestamps = [
        None,
        -(2**63),
        -1,
        0,
        1_500_000_000,
        2**63 - 1,
        *(START_MS + day * DAY_MS for day in range(5)),
    ]
    posts = [
        make_post(n, " Odd\n" if n % 2 else "", ms, stored_ms=1)
        for n, ms in enumerate(timestamps)
    ]
    by_day = PostsByDay(spark, work_dir)
    by_day.append(table(spark, "posts", posts))
    stored_df = by_day.read()
    assert collect_rows(stored_df.drop(DAY_PARTITION_COLUMN)) == posts
    assert (
        collect_rows(filter_by_time_range(stored_df, -1, 0).drop(DAY_PARTITION_COLUMN))
        == posts[2:4]
    )
    assert (
        collect_rows(filter_by_time_range(stored_df, START_MS + DAY_MS, START_MS)) == []
    )

    # Corrupt every other day's files so the read fails unless those partitions are pruned.
    for path in Path(work_dir).rglob("*.parquet"):
        if path.parent.name != f"{DAY_PARTITION_COLUMN}={START_MS // DAY_MS}":
            path.write_bytes(b"not parquet")
    assert collect_rows(
        filter_by_time_range(stored_df, START_MS, START_MS + 1).drop(
            DAY_PARTITION_COLUMN
        )
    ) == [posts[6]]


def test_materialize_writes_to_configured_shared_folder(spark, work_dir):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {SHARED_FOLDER_SETTING: work_dir}):
            materialized_df = materialize(spark.range(3))
    assert collect_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(work_dir in path for path in materialized_df.inputFiles())


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_settings_are_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), settings(
        spark, {"spark.sql.shuffle.partitions": 3, "made.up": 1}
    ):
        raise ZeroDivisionError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("made.up", None) is None


def test_monitor_resumes_from_jdbc_and_writes_in_one_transaction(spark, monkeypatch):
    # No real database: Spark's JDBC load and save are mocked, and the URL is a placeholder.
    history = table(
        spark,
        "term_results",
        [("spark", from_epoch_ms(0), from_epoch_ms(2000), 1, 1.0, 1.0)],
    ).withColumn("row_id", F.lit(1))
    saved_dfs = []
    monkeypatch.setattr(DataFrameReader, "load", lambda *_: history)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: saved_dfs.append(writer._df)
    )

    jdbc_table = JdbcTable(
        spark,
        "term_results",
        url="jdbc:example://db.example/scores",
        dbtable="term_results",
    )
    run_monitor(
        table(spark, "posts", POSTS),
        terms(spark, "spark", "new"),
        jdbc_table,
        now_ms=3500,
    )
    (written_df,) = saved_dfs
    assert written_df.rdd.getNumPartitions() == 1
    assert collect_rows(written_df) == [
        ("new", from_epoch_ms(2001), from_epoch_ms(3500), 1, 1.0, 1.0),
        ("spark", from_epoch_ms(2001), from_epoch_ms(3500), 1, 1.0, 0.5),
    ]


def test_report_writes_archive_and_query_counts_to_jdbc_idempotently(
    spark, awkward, monkeypatch
):
    # No real database: Spark's JDBC load and save are mocked with a dict of DataFrames.
    database = {
        name: table(spark, name, []).withColumn("run", F.lit(""))
        for name in ("reports", "query_frequency")
    }
    original_load = DataFrameReader.load

    def capture_dbtable(io, **options):
        io.dbtable = options.get("dbtable")
        return io

    def fake_load(reader, path=None):
        return original_load(reader, path) if path else database[reader.dbtable]

    def fake_save(writer):
        database[writer.dbtable] = database[writer.dbtable].unionByName(writer._df)

    for io_class in (DataFrameReader, DataFrameWriter):
        monkeypatch.setattr(io_class, "options", capture_dbtable)
    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)

    sources = Sources(
        awkward,
        {name: JdbcTable(spark, name, "run", dbtable=name) for name in database},
    )
    for run_id in ("monday", "monday", "tuesday"):
        sentiment_report(spark, sources, query="New", run_id=run_id)
    assert collect_rows(database["reports"], "search_query", "run") == [
        ("new", "monday"),
        ("new", "tuesday"),
    ]
    assert collect_rows(Inputs(spark, sources).frequency().read()) == [("new", 2)]


def test_query_counts_are_written_to_jdbc_in_parallel_and_visible_only_after_commit(
    spark, monkeypatch
):
    # No real database: Spark's JDBC load and save are mocked with a list of synthetic rows.
    db_rows = [("a", 5, None), ("a", 5, None), ("b", 1, "sunday")]
    partition_counts = []

    def fake_save(writer):
        partition_counts.append(writer._df.rdd.getNumPartitions())
        if len(partition_counts) == 2:
            raise OSError("stopped before the marker")
        db_rows.extend(collect_rows(writer._df) * 2)

    def count_terms(words, run_id):
        frequency.count(
            create_df(spark, [(word,) for word in words], "term STRING"), run_id
        )

    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda *_: create_df(spark, db_rows, f"{QUERY_FREQUENCY}, run STRING"),
    )
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    frequency = AppendOnlyQueryFrequency(
        JdbcTable(spark, "query_frequency", "run", dbtable="query_frequency")
    )
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ), pytest.raises(OSError):
        count_terms("abcdefgh", "monday")
    assert partition_counts[0] > 1
    assert collect_rows(frequency.read()) == [("a", 10), ("b", 1)]

    for run_id in ("sunday", "monday", "monday", None, None):
        count_terms(["a", "a", ""], run_id)
    assert collect_rows(frequency.read()) == [("", 3), ("a", 16), ("b", 1)]
