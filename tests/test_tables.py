"""Table writes are atomic, idempotent per run key, and leave unrelated files untouched."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from stockhouse.sources.files import SharedPath
from stockhouse.sources.scratch import materialize, create_scratch_folder, scratch_scope
from stockhouse.sources.tables import ConcurrentWriteError, Table
from tests.support import make_df, collect_multiset, write_rows

SCHEMA = "id bigint, shelf string"


@pytest.fixture
def table(spark, tmp_path):
    write_rows(tmp_path / "seed.parquet", SCHEMA, [(1, "a"), (2, "b")])
    return Table(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        str(tmp_path / "seed.parquet"),
        section="shelf",
    )


def test_append_is_idempotent_per_run_key_and_returns_original_report(spark, table):
    first_report = table.append(
        make_df(spark, SCHEMA, [(3, "a")]),
        "run",
        {"highest": F.max("id")},
        {"by": "me"},
    )
    retry_report = table.append(make_df(spark, SCHEMA, [(4, "a")]), "run")
    assert (
        first_report
        == retry_report
        == table.report("run")
        == {"rows_written": 1, "highest": 3, "by": "me"}
    )
    assert collect_multiset(table.read()) == Counter([(1, "a"), (2, "b"), (3, "a")])


def test_partition_rewrite_preserves_files_of_other_partitions(spark, table):
    table.append(make_df(spark, SCHEMA, [(3, "a"), (4, "b")]), "first")
    original_files = set(table.read(["b"]).inputFiles())
    table.rewrite(make_df(spark, SCHEMA, [(5, "a"), (6, "b")]), "second", ["a"])
    assert collect_multiset(table.read()) == Counter(
        [(2, "b"), (4, "b"), (5, "a"), (6, "b")]
    )
    assert collect_multiset(table.untouched("second")) == Counter([(2, "b"), (4, "b")])
    assert original_files < set(table.read(["b"]).inputFiles())


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    failing_df = spark.range(0, 8, 1, 4).select(
        "id", F.when(F.col("id") < 7, "a").otherwise(F.raise_error("disk full"))
    )
    with pytest.raises(SparkRuntimeException):
        table.rewrite(failing_df.toDF("id", "shelf"), "run")
    assert table.report("run") is None
    assert collect_multiset(table.read()) == Counter([(1, "a"), (2, "b")])
    table.rewrite(make_df(spark, SCHEMA, []), "run")
    assert table.read().isEmpty()


def test_earlier_snapshot_remains_readable_after_rewrite(spark, table):
    table.append(make_df(spark, SCHEMA, [(3, "a")]), "first")
    snapshot_df = table.read()
    table.rewrite(snapshot_df.filter("id > 2"), "second")
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_rewrite_from_stale_snapshot_fails_without_losing_appended_rows(spark, table):
    stale_df = table.read()
    Table(spark, table.location, SCHEMA, table.seed, "shelf").append(
        make_df(spark, SCHEMA, [(9, "a")]), "other"
    )
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(stale_df, "run")
    table.compact("run")
    assert table.read().count() == 3


def test_append_succeeds_when_concurrent_rewrite_commits_first(
    spark, table, monkeypatch
):
    other_writer = Table(spark, table.location, SCHEMA, table.seed, "shelf")
    write_files = table._write_files

    def write_with_concurrent_compaction(*args):
        other_writer.compact("other")
        return write_files(*args)

    monkeypatch.setattr(table, "_write_files", write_with_concurrent_compaction)
    table.append(make_df(spark, SCHEMA, [(9, "a")]), "run")
    assert table.read().count() == 3


@pytest.mark.parametrize("overtaken", ["rewrite", "append"])
def test_commit_race_does_not_lose_appends(spark, table, monkeypatch, overtaken):
    other_writer = Table(spark, table.location, SCHEMA, table.seed, "shelf")
    publish = SharedPath.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        other_writer.append(make_df(spark, SCHEMA, [(8, "a")]), "rival")
        if overtaken == "append":
            other_writer.compact("tidy")
        publish(*args)

    monkeypatch.setattr(SharedPath, "publish_text", publish_after_concurrent_commit)
    if overtaken == "rewrite":
        table.compact("tidy")
    table.append(make_df(spark, SCHEMA, [(9, "a")]), "run")
    for run_key in ("tidy", "tidy again"):
        table.compact(run_key)
        other_writer.append(make_df(spark, SCHEMA, [(8, "a")]), "rival")
        assert collect_multiset(table.read(), "id") == Counter([(1,), (2,), (8,), (9,)])


def test_concurrent_appends_with_same_run_key_commit_once(spark, table, monkeypatch):
    other_writer = Table(spark, table.location, SCHEMA, table.seed, "shelf")
    write_files = table._write_files
    df = make_df(spark, SCHEMA, [(9, "a")])
    monkeypatch.setattr(
        table,
        "_write_files",
        lambda *args: other_writer.append(df, "run") and write_files(*args),
    )
    table.append(df, "run")
    assert (table.read().count(), table.version()) == (3, 1)


def test_changed_partitioning_is_rejected_until_table_is_compacted(spark, tmp_path):
    Table(spark, str(tmp_path), SCHEMA, section="shelf").append(
        make_df(spark, SCHEMA, [(1, "a"), (2, "b")]), "run"
    )
    table = Table(spark, str(tmp_path), SCHEMA, section="if(id < 9, 'low', 'high')")
    with pytest.raises(ValueError, match="compact"):
        table.read(["low"])
    table.compact("tidy")
    assert table.read(["low"]).count() == 2


def test_compaction_marks_old_folders_unused_and_retains_run_keys(spark, table):
    for run_number in (3, 4):
        table.append(
            make_df(spark, SCHEMA, [(run_number, "a")]),
            f"run {run_number}",
            notes={"cursor": run_number},
        )
    table.compact("tidy")
    table.append(make_df(spark, SCHEMA, [(3, "a")]), "run 3")
    assert (table.read().count(), table.latest_note("cursor")) == (4, 4)
    assert len(table.unused_folders()) == 2
    assert (
        len(list(Path(table.location, "_commits").glob("0*"))) == 1
        and table.version() == 3
    )
    assert not any(
        folder in file
        for folder in table.unused_folders()
        for file in table.read().inputFiles()
    )


def test_append_rejects_mismatched_column_types(spark, table):
    with pytest.raises(ValueError, match="id"):
        table.append(make_df(spark, "id int, shelf string", [(3, "a")]), "run")


def test_only_output_tables_may_be_missing(warehouse_with):
    warehouse = warehouse_with()
    assert warehouse.read("alert_history").isEmpty()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        warehouse.read("fct_inventory_history")


def test_scratch_uses_shared_directory_and_scope_deletes_only_its_own_files(spark):
    unscoped_dir = Path(str(create_scratch_folder(spark, "kept")))
    with scratch_scope():
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(unscoped_dir.parent.as_uri())
    assert str(unscoped_dir.parent) == spark.conf.get(
        "spark.checkpoint.dir", str(unscoped_dir.parent)
    )
    assert unscoped_dir.exists() and not Path(file.removeprefix("file://")).exists()
