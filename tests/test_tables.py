"""Tests for table writes, merges and compaction, including jobs that fail partway through."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, raise_error, when

from carestrata.bronze import compaction
from carestrata.cli import main
from carestrata.operators.merges import (
    append_newer,
    merge_by_key,
    refresh_partitions,
    upsert_newer,
)
from carestrata.session import configure, create_small_dataframe
from carestrata.settings import TABLE_FORMAT, WORK_FOLDER
from carestrata.sources.keyed import KeyedTable, read_table
from carestrata.sources.tables import Table
from carestrata.sources.workspace import new_work_path
from tests.compare import collect_sorted_values

SCHEMA = "id string, part string, version int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    """Create a table with one row in each of three partitions, including a null partition."""
    table = Table(spark, str(tmp_path / "table"), "part")
    table.replace(
        create_small_dataframe(
            spark, [("a", "x", 1), ("b", "y/ %é", 1), ("c", None, 1)], SCHEMA
        )
    )
    return table


def _read_table_rows(table: Table) -> list[tuple]:
    return collect_sorted_values(
        read_table(table.spark, table.path), "id", "part", "version"
    )


def _list_partition_files(table: Table, partition: str | None) -> set[str]:
    return set(table.read(partitions=[partition]).inputFiles())


def test_failed_write_preserves_existing_rows(spark, table):
    rows_before = _read_table_rows(table)
    failing_col = when(col("id") == "b", raise_error("lost")).otherwise(col("version"))
    with pytest.raises(Exception, match="lost"):
        table.replace(table.read().withColumn("version", failing_col), arranged=True)
    assert _read_table_rows(table) == rows_before


def test_uncommitted_first_write_does_not_create_table(
    spark, tmp_path, stop_before_publishing
):
    with stop_before_publishing("new"):
        Table(spark, str(tmp_path / "new")).replace(spark.range(3))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "new"))


def test_self_overwrite_preserves_existing_reader_snapshot(table):
    snapshot_df = table.read()
    assert table.replace(table.read().where("id <> 'a'").drop("version")) == 2
    assert table.read().columns == ["id", "part"]
    assert collect_sorted_values(snapshot_df, "id", "version") == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]


def test_retried_append_is_idempotent(spark, table):
    df = create_small_dataframe(spark, [("d", "x", 1)], SCHEMA)
    assert [table.append(df, marks={"load": n}) for n in (4, 4, 3, 5)] == [1, 0, 0, 1]
    assert collect_sorted_values(table.read_last_write(), "id") == [("d",)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(
        create_small_dataframe(
            spark, [("d", "x", "new")], "id string, part string, note string"
        )
    )
    df = table.read(partitions=["x"])
    assert collect_sorted_values(df, "id", "version", "note") == [
        ("a", 1, None),
        ("d", None, "new"),
    ]
    with pytest.raises(ValueError, match="stored as int"):
        table.append(
            create_small_dataframe(spark, [("x", "one")], "part string, version string")
        )


def test_file_format_is_configurable(spark, tmp_path):
    session = configure(spark.newSession())
    session.conf.set(TABLE_FORMAT, "orc")
    Table(session, str(tmp_path)).replace(session.range(2))
    assert list(tmp_path.rglob("*.orc"))
    assert collect_sorted_values(read_table(spark, str(tmp_path)), "id") == [(0,), (1,)]


def test_merge_moves_and_deletes_rows_without_rewriting_other_partitions(spark, table):
    files_before = _list_partition_files(table, "x")
    keys_df = create_small_dataframe(spark, [("b",), ("c",)], "id string")
    merge_by_key(
        table, "id", keys_df, create_small_dataframe(spark, [("c", "x", 2)], SCHEMA)
    )
    assert _read_table_rows(table) == [("a", "x", 1), ("c", "x", 2)]
    assert files_before < _list_partition_files(table, "x")


def test_upsert_applies_only_newer_versions(spark, table):
    files_before = _list_partition_files(table, "x")
    updates = [
        ("a", "z", 0),
        ("a", "z", 1),
        ("b", "z", 2),
        ("b", None, 3),
        ("d", "z", 0),
    ]
    for _ in range(2):
        upsert_newer(
            table, create_small_dataframe(spark, updates * 2, SCHEMA), "id", ["version"]
        )
        assert _read_table_rows(table) == [
            ("a", "x", 1),
            ("b", None, 3),
            ("c", None, 1),
            ("d", "z", 0),
        ]
    assert _list_partition_files(table, "x") == files_before


def test_changes_are_merged_on_read_until_compaction(spark, table):
    keyed = KeyedTable(spark, table.path)
    base_files = set(table.read().inputFiles())
    updates = [
        ("a", "z", 0),
        ("a", "z", 1),
        ("b", "z", 2),
        ("b", None, 3),
        ("d", "z", 0),
    ]
    updates = create_small_dataframe(spark, updates * 2, SCHEMA)
    assert [append_newer(keyed, updates, ["version"]) for _ in range(2)] == [2, 0]
    deleted_keys_df = create_small_dataframe(spark, [("c",), ("d",)], "id string")
    keyed.amend(create_small_dataframe(spark, [("b", "x", 0)], SCHEMA), deleted_keys_df)
    assert _read_table_rows(table) == [("a", "x", 1), ("b", "x", 0)]
    assert set(table.read().inputFiles()) == base_files

    main(["compact", f"--table={table.path}"])
    assert keyed.changes.is_empty() and _read_table_rows(table) == [
        ("a", "x", 1),
        ("b", "x", 0),
    ]


def test_latest_change_is_readable_after_compaction_and_cleanup(spark, tmp_path):
    keyed = KeyedTable(spark, str(tmp_path))
    keyed.amend(spark.range(5))
    version_before = keyed.changes.version().number
    keyed.amend(spark.range(4, 6), removed=spark.range(1))
    assert compaction.compact(keyed.changes) and not keyed.discard_superseded()
    assert collect_sorted_values(keyed.read_changed_since(version_before), "*") == [
        (4,),
        (5,),
    ]
    version_before = keyed.changes.version().number
    keyed.amend(spark.range(1).where("id < 0"))
    assert keyed.read_changed_since(version_before).isEmpty()


def test_cleanup_removes_only_superseded_directories_from_current_run(spark, table):
    earlier_run_dir = Path(table.path, "data", "of-an-earlier-run")
    earlier_run_dir.mkdir()
    table.replace_partitions(
        create_small_dataframe(spark, [("d", "x", 1)], SCHEMA), ["x"]
    )
    assert (
        table.discard_superseded() == [str(earlier_run_dir)]
        and earlier_run_dir.exists()
    )
    assert (
        len(list(Path(table.path).rglob("*.parquet")))
        == len(_read_table_rows(table))
        == 3
    )


def test_incremental_refresh_recomputes_all_changed_partitions(spark, table, tmp_path):
    counts = Table(spark, str(tmp_path / "counts"), "part")

    def refresh() -> set:
        return refresh_partitions(counts, table, lambda df: df.groupBy("part").count())

    assert len(refresh()) == 3
    table.append(create_small_dataframe(spark, [("d", "x", 1)], SCHEMA))
    table.replace_partitions(create_small_dataframe(spark, [], SCHEMA), [None])
    assert (refresh(), refresh()) == ({"x", None}, set())
    assert collect_sorted_values(counts.read(), "part", "count") == [
        ("x", 2),
        ("y/ %é", 1),
    ]


@pytest.fixture
def fragmented(spark, tmp_path) -> Table:
    """Create a table with twelve files in one partition and a single file in another."""
    table = Table(spark, str(tmp_path / "fragmented"), "part")
    part = when(col("id") == 0, "tidy").alias("part")
    df = spark.range(6_000, numPartitions=12).select(
        "id", md5(F.bin("id")).alias("text"), part
    )
    table.replace(df, arranged=True)
    return table


def test_compaction_reaches_target_file_size_and_preserves_rows(fragmented):
    rows_before = collect_sorted_values(fragmented.read(), "*")
    untouched_files = _list_partition_files(fragmented, "tidy")
    target_bytes = (
        compaction.get_partition_layouts(fragmented)[None].size_bytes // 3 + 1
    )
    assert set(compaction.compact(fragmented, target_bytes)) == {None}
    assert (
        len(_list_partition_files(fragmented, None)),
        _list_partition_files(fragmented, "tidy"),
    ) == (3, untouched_files)
    assert collect_sorted_values(fragmented.read(), "*") == rows_before
    assert not compaction.compact(fragmented, target_bytes)


def test_unpartitioned_table_is_fully_compacted(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for _ in range(2):
        table.append(spark.range(10, numPartitions=3))
    main(["compact", f"--table={tmp_path}"])
    assert (len(table.read().inputFiles()), table.read().count()) == (1, 20)


def test_base_table_compaction_preserves_changes_and_last_append(spark, tmp_path):
    keyed = KeyedTable(spark, str(tmp_path))
    for start in (0, 5):
        keyed.base.append(spark.range(start, start + 5))
    keyed.amend(spark.range(10, 11), removed=spark.range(9))
    assert compaction.compact(keyed.base)
    assert (
        sorted(collect_sorted_values(keyed.read(), "id")),
        keyed.base.read().count(),
    ) == ([(9,), (10,)], 10)
    assert keyed.base.read_last_write().count() == 5


def test_compaction_aborts_on_row_loss(fragmented, monkeypatch):
    monkeypatch.setattr(
        compaction, "_regrouped", lambda table, *_: table.read().where("id > 9")
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert fragmented.version().number == 1


def test_work_paths_are_unique_and_under_configured_directory(spark):
    first, second = (Path(new_work_path(spark, "stage")) for _ in range(2))
    assert first != second
    assert first.parent == Path(spark.conf.get(WORK_FOLDER))
