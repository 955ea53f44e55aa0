"""Tests for persisted tables, CDC merges and streaming jobs under replays, late data and failures."""

from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import to_multiset, database, rows_of
from tieout import AuditError, Sides
from tieout.operators.incremental import Replica, StoredAudit
from tieout.plans import clean_up, streams
from tieout.plans.definitions import load_sql_definition
from tieout.storage import files
from tieout.storage.scratch import (
    materialise,
    new_scratch_path,
    get_shared_root,
    store,
    workspace,
)
from tieout.storage.tables import BatchTable
from tieout.streaming.edits import LiveStatus
from tieout.streaming.job import STATE_STORE_SETTING
from tieout.streaming.loads import LoadDeadlineMonitor

CHANGES_SCHEMA = (
    "change_id long, changed_at timestamp_ntz, is_delete boolean, k string, v string"
)


def day(day_of_month):
    return datetime(2026, 3, day_of_month)


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_only_scratch_tables_are_marked_for_deletion_on_exit(spark, table, tmp_path):
    def is_marked_for_deletion(df):
        file_system, path = files.resolve_hadoop_path(
            spark, df.inputFiles()[0].removeprefix("file://")
        )
        return file_system.cancelDeleteOnExit(path.getParent())

    assert is_marked_for_deletion(materialise(table("a int", (1,)), "test"))
    assert not is_marked_for_deletion(
        store(table("a int", (1,)), str(tmp_path / "result"))
    )


def test_workspace_is_deleted_on_context_exit(spark, table):
    with workspace(spark, "test") as persist:
        (path,) = persist(table("a int", (1,))).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_cluster_without_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(AuditError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_batch_append_is_idempotent_and_atomic(spark, table, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), "a int")
    table("a int", (9,)).write.parquet(str(tmp_path / "batch=-1_interrupted"))
    assert rows_of(batch_table.read()) == []
    batch_table.append(-1, table("a int", (1,)))
    batch_table.append(-1, table("a int", (2,)))
    batch_table.append(5, table("a int", (3,)))
    assert to_multiset(batch_table.read()) == to_multiset([(1,), (3,)]) and rows_of(
        batch_table.read(through=4)
    ) == [(1,)]


def test_replica_merge_handles_late_and_duplicate_changes(table, tmp_path):
    initial_df = table(
        "k string, v string", ("kept", "0"), ("edited", "0"), ("deleted", "0")
    )
    newer_df = table(
        CHANGES_SCHEMA,
        (1, day(5), False, "edited", None),
        (2, day(5), True, "deleted", None),
    )
    late_keys = ["edited", "deleted", "new"]
    older_df = table(
        CHANGES_SCHEMA,
        *[
            (3 + index, day(1), False, key, "old")
            for index, key in enumerate(late_keys)
        ],
    )
    for batch_id, changes_df in enumerate([newer_df, older_df, older_df], 1):
        Replica(str(tmp_path), initial_df, ["k"]).merge(batch_id, changes_df)
    current_df = Replica(str(tmp_path), initial_df, ["k"]).read()
    assert to_multiset(current_df) == to_multiset(
        [("kept", "0", None), ("edited", None, 1), ("new", "old", 5)]
    )


def test_audit_update_is_incremental_and_idempotent(table, tmp_path):
    origin_df = table("id long, k string, v string", (1, "a", "x"), (2, "b", "x"))
    audit = StoredAudit(
        str(tmp_path),
        Sides(origin_df, table("k string, v string", ("b", "x")), ["k"], ["v"]),
        "id",
    )
    changes_df = table(
        CHANGES_SCHEMA,
        (1, day(2), False, "a", "x"),
        (2, day(2), False, "c", "x"),
        (3, day(2), True, "d", None),
    )
    for batch_id, batch_df in enumerate(
        [changes_df, changes_df, table(CHANGES_SCHEMA, (4, day(1), True, "a", None))], 1
    ):
        audit.update(batch_id, batch_df)
        assert to_multiset(audit.progress().select("k", "trend")) == to_multiset(
            [("a", "fixed"), ("b", "unchanged"), ("c", "broken")]
        )
    assert {row.k for row in audit.table.read_batch(1).collect()} == {"a", "c", "d"}


@pytest.mark.parametrize(
    "job", [clean_up.current_people, clean_up.audit_progress, streams.site_translation]
)
def test_job_rerun_on_persisted_tables_is_idempotent(spark, messy_data, tmp_path, job):
    first_result = to_multiset(job(spark, messy_data, str(tmp_path)))
    assert to_multiset(job(spark, messy_data, str(tmp_path))) == first_result


def test_repaired_copy_preserves_all_rows_and_unrelated_columns(
    spark, messy_data, tmp_path
):
    repairs_df = clean_up.repairs(spark, messy_data, str(tmp_path))
    inserts = repairs_df.filter("action = 'insert'").select("person_id").collect()
    original_rows = rows_of(
        spark.read.parquet(f"{messy_data}/person.parquet").select("id", "loaded_at")
    )
    repaired_df = spark.read.parquet(str(tmp_path / "repaired_copy")).select(
        "person_id", "loaded_at"
    )
    assert inserts and to_multiset(repaired_df) == to_multiset(
        original_rows + [(person_id, None) for (person_id,) in inserts]
    )


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (streams.load_statuses, "statuses"),
        (streams.load_deadlines, "verdicts"),
        (streams.current_statuses, "statuses"),
        (streams.hourly_drift, "hourly_counts"),
        (streams.site_translation, "translation"),
    ],
)
def test_stream_output_is_exactly_once_after_mid_batch_failure(
    spark, messy_data, tmp_path, monkeypatch, job, last_table
):
    write_text, failed_commits = files.write_text, []

    def fail_once_before_commit(session, path, text):
        if f"/{last_table}/_committed/1_" in path and not failed_commits:
            failed_commits.append(path)
            raise OSError("stopped by the test")
        write_text(session, path, text)

    monkeypatch.setattr(files, "write_text", fail_once_before_commit)
    with pytest.raises(StreamingQueryException):
        job(spark, messy_data, str(tmp_path))
    result_df = job(spark, messy_data, str(tmp_path))
    assert failed_commits and to_multiset(result_df) == to_multiset(
        database(messy_data).sql(load_sql_definition(job)).fetchall()
    )
    if job is streams.hourly_drift:
        late_count = spark.read.parquet(str(tmp_path / "late_changes")).count()
        assert late_count == sum(row.late_changes for row in result_df.collect()) > 0


@pytest.mark.parametrize(
    ("forget_after", "changes"), [(timedelta(days=1), 3), (timedelta(0), 4)]
)
def test_state_ttl_evicts_old_changes_without_dropping_late_data(
    spark, table, tmp_path, forget_after, changes
):
    origin_df = table("id long, k string, v string", (1, "a", "x"))
    latest_change = (1, day(30), False, "a", "x")
    for change in (
        latest_change,
        (2, day(1), True, "a", None),
        (3, day(2), False, "a", "y"),
        latest_change,
    ):
        table(CHANGES_SCHEMA, change).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
    change_stream = (
        spark.readStream.schema(CHANGES_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "inbox"))
    )
    job = LiveStatus(
        Sides(origin_df, change_stream, ["k"], ["v"]),
        "id",
        str(tmp_path / "job"),
        forget_after,
    )
    (query := job.start()).awaitTermination()
    assert rows_of(job.result()) == [("a", 1, 1, changes, "MATCH")]
    assert "rocksdb" in query.lastProgress.json and "HDFSBacked" in spark.conf.get(
        STATE_STORE_SETTING
    )


@pytest.fixture
def after_arrival_of(spark, table, tmp_path):
    """Provide a function that feeds extracts and loads to a deadline monitor and returns it. Rows 1 and 2 have key A."""
    schemas = {
        "extracts": "row_id long, extracted_at timestamp_ntz",
        "loads": "key string, loaded_at timestamp_ntz",
    }

    def ingest(**events):
        for name, schema in schemas.items():
            table(schema, *events.get(name, [])).write.parquet(
                str(tmp_path / name), mode="append"
            )
        input_streams = [
            spark.readStream.schema(schema).parquet(str(tmp_path / name))
            for name, schema in schemas.items()
        ]
        monitor = LoadDeadlineMonitor(
            *input_streams,
            table("row_id long, key string", (1, "A"), (2, "A")),
            str(tmp_path / "watch"),
        )
        monitor.catch_up()
        return monitor

    return ingest


def test_verdict_is_pending_until_deadline_and_updated_by_late_arriving_load(
    after_arrival_of,
):
    monitor = after_arrival_of(extracts=[(1, day(1))])
    assert [monitor.result(now).first().verdict for now in (day(2), day(3))] == [
        "PENDING",
        "OVERDUE",
    ]
    window_start = day(1) - timedelta(minutes=5)
    monitor = after_arrival_of(
        loads=[
            ("A", day(2)),
            ("A", window_start),
            ("A", window_start - timedelta(microseconds=1)),
        ]
    )
    assert rows_of(monitor.result(day(9))) == [
        (1, "A", day(1), window_start, "ON_TIME")
    ]


def test_verdicts_are_correct_with_date_range_pruning(after_arrival_of):
    before_midnight = day(2) - timedelta(minutes=5)
    after_arrival_of(
        extracts=[(1, day(2))], loads=[("A", before_midnight), ("A", day(21))]
    )
    after_arrival_of(loads=[("A", day(4))])
    monitor = after_arrival_of(extracts=[(2, day(20))])
    assert to_multiset(monitor.result()) == to_multiset(
        [
            (1, "A", day(2), before_midnight, "ON_TIME"),
            (2, "A", day(20), day(21), "ON_TIME"),
        ]
    )


def test_deadline_monitor_handles_nulls_duplicates_and_empty_batches(after_arrival_of):
    assert rows_of(after_arrival_of().result()) == []
    after_arrival_of(
        extracts=[(1, day(1)), (1, day(1)), (None, day(1)), (3, day(1))],
        loads=[(None, day(1))],
    )
    after_arrival_of(extracts=[(2, None)], loads=[("A", None), (None, None)])
    after_arrival_of()
    monitor = after_arrival_of(loads=[("A", day(2)), ("A", day(2)), (None, day(2))])
    overdue_rows = [(row_id, None, day(1), None, "OVERDUE") for row_id in (None, 3)]
    assert to_multiset(monitor.result()) == to_multiset(
        [(1, "A", day(1), day(2), "ON_TIME"), *overdue_rows]
    )


def test_deadline_monitor_limits_batch_scans_and_scans_history_once(
    after_arrival_of, stages_of
):
    def count_input_records(**events):
        return sum(
            stage.inputRecords()
            for stage in stages_of(lambda: after_arrival_of(**events))
        )

    extracts = [(row_id, day(1)) for row_id in range(500)]
    loads = [(f"P{n}", day(1)) for n in range(500)]
    assert count_input_records(extracts=extracts, loads=loads) // 1000 <= 4
    assert count_input_records(loads=[("A", day(1))]) // 1000 == 1
