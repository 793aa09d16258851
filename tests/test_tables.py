"""Tests for table storage: atomic writes, replays, merges, compaction, resets and the catalog."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, input_file_name

from eventlake.operators.narrowing import read_matching_rows
from eventlake.operators.upsert import insert_new, upsert
from eventlake.streaming.flow import Flow, LostProgressError
from eventlake.tables import ProtectedTableError, TableSpec, Warehouse
from eventlake.tables import table as table_module
from eventlake.tables.files import HadoopFiles
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe, get_physical_plan

SCHEMA = "id int, name string"
APPEND_ONLY_SPEC = TableSpec(
    "log", "It's append-only.", SCHEMA, properties={"team": "shop"}
)
KEYED_SPEC = TableSpec("keyed", "Updated by id.", SCHEMA, key=("id",))


@pytest.fixture
def rows(spark):
    return lambda *records: make_dataframe(spark, SCHEMA, records)


def assert_table_rows(warehouse, spec, expected):
    """Assert that the DataFrame read, SQL read and recorded row count match ``expected``."""
    table = warehouse.table(spec)
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        warehouse.spark.table(f"{warehouse.database}.{spec.name}"), expected
    )
    assert table.head().table_rows == len(expected)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location, warehouse.database)


def test_catalog_comment_and_properties_match_spec(spark, warehouse):
    name = f"{warehouse.database}.log"
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [])
    assert spark.catalog.getTable(name).description == "It's append-only."
    assert ("team", "shop") in rows_of(spark.sql(f"SHOW TBLPROPERTIES {name}"))

    reopen_warehouse(warehouse).table(
        replace(APPEND_ONLY_SPEC, comment="Changed.", properties={"team": "finance"})
    )
    assert spark.catalog.getTable(name).description == "Changed."
    assert ("team", "finance") in rows_of(spark.sql(f"SHOW TBLPROPERTIES {name}"))


def test_replace_preserves_snapshot_isolation(warehouse, rows):
    table = warehouse.table(APPEND_ONLY_SPEC)
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("id", col("id") + 1))
    assert rows_of(snapshot_df) == [(1, "a")]
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [(2, "a")])


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table(APPEND_ONLY_SPEC)
    table.append(rows((1, "a")))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(id) AS id", "if(id = 3, raise_error('made-up failure'), 'x') AS name"
    )
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(failing_df)
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [(1, "a")])


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(6, numPartitions=2).selectExpr("int(id) AS id", "'x' AS name")
    warehouse.table(APPEND_ONLY_SPEC).append(
        df.mapInArrow(fail_first_attempt, df.schema)
    )
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [(i, "x") for i in range(6)])


def test_publish_rejects_conflicting_writer(spark, tmp_path):
    files = HadoopFiles(spark, str(tmp_path))
    for name in ("_first", "_second"):
        files.write_text(f"{tmp_path}/{name}/who", name)
    files.publish(f"{tmp_path}/_first", f"{tmp_path}/1")
    with pytest.raises(FileExistsError):
        files.publish(f"{tmp_path}/_second", f"{tmp_path}/1")
    assert files.read_text(f"{tmp_path}/1/who") == "_first"


def test_upsert_writes_only_changed_rows(warehouse, rows, either_size):
    table = warehouse.table(KEYED_SPEC)
    upsert(
        table,
        rows((1, "same"), (2, "old"), (3, "doomed"), (None, "old"), (5, "untouched")),
    )
    batch_df = rows(
        (1, "same"), (2, None), (3, "delete"), (None, "new"), (4, "new"), (9, "delete")
    )
    upsert(table, batch_df, delete_when=col("name") == "delete")
    assert_same_rows(
        table.changes(after=1).drop("_commit"),
        [
            (2, "old", "update_preimage"),
            (2, None, "update_postimage"),
            (3, "doomed", "delete"),
            (None, "old", "update_preimage"),
            (None, "new", "update_postimage"),
            (4, "new", "insert"),
        ],
    )
    upsert(table, rows((2, "old"), (3, "back")))
    expected = [
        (1, "same"),
        (2, "old"),
        (3, "back"),
        (None, "new"),
        (4, "new"),
        (5, "untouched"),
    ]
    assert_table_rows(warehouse, KEYED_SPEC, expected)


def test_insert_new_skips_existing_keys(warehouse, rows, either_size):
    table = warehouse.table(APPEND_ONLY_SPEC)
    existing_rows = [(key, "old") for key in (None, 1, 2, 3, 4)]
    insert_new(table, rows(*existing_rows), ["id"])
    insert_new(table, rows((None, "new"), (1, "new"), (7, "new")), ["id"])
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [*existing_rows, (7, "new")])


def test_compaction_preserves_rows_for_batch_and_streaming_reads(warehouse, rows):
    source = warehouse.table(APPEND_ONLY_SPEC)
    target = warehouse.table(replace(APPEND_ONLY_SPEC, name="copy"))
    flow = Flow("copy", source.read_stream("copy"), target, target.append)
    records = [(i // 2, "x") for i in range(12)]
    source.append(rows(*records[:4]))
    flow.run()
    source.append(rows(*records[4:8]))
    file_count_before = len(source.read().inputFiles())

    source.compact()
    source.compact()
    assert len(source.read().inputFiles()) == 1 < file_count_before
    source.append(rows(*records[8:]))
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, records)
    assert_same_rows(flow.run().read(), records)
    assert_same_rows(source.changes(after=1).select("id", "name"), records[4:])
    assert [path.split("/")[-2][-1] for path in source.superseded_folders()] == [
        "1",
        "2",
    ]

    restarted_flow = Flow(
        "copy",
        reopen_warehouse(warehouse).table(APPEND_ONLY_SPEC).read_stream("copy"),
        target,
        target.append,
    )
    assert_same_rows(restarted_flow.run().read(), records)


def test_new_readers_use_compacted_files(spark, warehouse, rows):
    source = warehouse.table(APPEND_ONLY_SPEC)
    target = warehouse.table(replace(APPEND_ONLY_SPEC, name="copy"))
    for i in range(12):
        source.append(rows((i, "x")))
        if i in (3, 8):
            source.compact()
    stream_df = source.read_stream("new").withColumn("name", input_file_name())
    for df in (
        Flow("copy", stream_df, target, target.append).run().read(),
        spark.table(f"{warehouse.database}.log").withColumn("name", input_file_name()),
    ):
        is_compacted = col("name").contains("/compacted/")
        assert_same_rows(
            df.select("id", is_compacted), [(n, n <= 8) for n in range(12)]
        )


def test_commits_do_not_add_catalog_tables_or_partitions(spark, warehouse, rows):
    for i in range(3):
        warehouse.table(APPEND_ONLY_SPEC).replace(rows((i, "x")))
        upsert(warehouse.table(KEYED_SPEC), rows((0, str(i))))
    names = [
        t.name
        for t in spark.catalog.listTables(warehouse.database)
        if not t.isTemporary
    ]
    assert names == ["keyed", "keyed_changes", "log"]
    for name in names:
        columns = spark.catalog.listColumns(f"{warehouse.database}.{name}")
        assert not any(column.isPartition for column in columns)
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [(2, "x")])
    warehouse.table(APPEND_ONLY_SPEC).append(rows((3, "y")))
    assert_table_rows(warehouse, APPEND_ONLY_SPEC, [(2, "x"), (3, "y")])


def test_catalog_name_conflict_raises(spark, warehouse):
    spark.sql(f"CREATE VIEW {warehouse.database}.log AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="another table"):
        warehouse.table(APPEND_ONLY_SPEC)


def test_merge_prunes_buckets_by_key(warehouse, rows, as_if_large, monkeypatch):
    monkeypatch.setattr(table_module, "TARGET_FILE_BYTES", 150)
    table = warehouse.table(KEYED_SPEC)
    upsert(table, rows(*((i, "old") for i in range(200))).coalesce(1))
    table.compact()
    upsert(table, rows((7, "new")))

    matched_df = read_matching_rows(table, rows((7, None)), ["id"])
    assert rows_of(matched_df) == [(7, "new")]
    assert "PartitionFilters: [_bucket" in get_physical_plan(matched_df)
    assert len(table.read().inputFiles()) > 8


def test_missing_checkpoint_raises_without_appending_duplicates(warehouse, rows):
    source = warehouse.table(APPEND_ONLY_SPEC)
    target = warehouse.table(replace(APPEND_ONLY_SPEC, name="copy"))
    source.append(rows((1, "a")))
    flow = Flow("copy", source.read_stream("copy"), target, target.append)
    flow.run()
    checkpoint_dir = Path(target.progress_folder("copy").removeprefix("file:"))
    checkpoint_dir.rename(checkpoint_dir.with_name("lost"))
    with pytest.raises(LostProgressError):
        flow.run()
    assert_table_rows(warehouse, target.spec, [(1, "a")])


def test_sort_order_is_applied_on_write_and_compaction(warehouse, rows):
    table = warehouse.table(replace(APPEND_ONLY_SPEC, sort_by=("name",)))
    table.append(rows((1, "d"), (2, "a")).coalesce(1))
    assert rows_of(table.read()) == [(2, "a"), (1, "d")]
    table.append(rows((3, "c"), (4, "b")))
    table.compact()
    assert [name for _, name in rows_of(table.read())] == ["a", "b", "c", "d"]


def test_compaction_is_due_at_threshold_and_merges_updates(warehouse, rows):
    spec = replace(KEYED_SPEC, compact_every=3)
    table = warehouse.table(spec)
    for name in "abc":
        assert not table.is_compaction_due()
        upsert(table, rows((1, name), (ord(name), name)))
    assert table.is_compaction_due()
    table.compact()
    assert len(table.read().inputFiles()) == 1 and not table.is_compaction_due()
    assert len(table.superseded_folders()) == 3
    upsert(table, rows((1, "d")))
    assert_table_rows(warehouse, spec, [(1, "d"), (97, "a"), (98, "b"), (99, "c")])


def test_compacting_small_updates_does_not_rewrite_base_file(spark, warehouse, rows):
    table = warehouse.table(KEYED_SPEC)
    table.append(
        spark.range(2000).selectExpr("int(id) AS id", "sha1(string(id)) AS name")
    )
    table.compact()
    (base_file,) = table.read().inputFiles()
    for name in "ab":
        upsert(table, rows((1, name)))
    table.compact()
    assert (
        base_file in table.read().inputFiles() and len(table.read().inputFiles()) == 2
    )
    assert rows_of(table.read().filter("id = 1")) == [(1, "b")]


def test_schema_evolution_null_fills_new_columns_and_rejects_mismatches(
    spark, warehouse, rows
):
    warehouse.table(APPEND_ONLY_SPEC).append(rows((1, "a")))
    evolved_spec = replace(APPEND_ONLY_SPEC, columns=f"{SCHEMA}, fee double")
    warehouse.table(evolved_spec).append(
        make_dataframe(spark, evolved_spec.columns, [(2, "b", 0.5)])
    )
    assert_table_rows(
        reopen_warehouse(warehouse), APPEND_ONLY_SPEC, [(1, "a", None), (2, "b", 0.5)]
    )
    with pytest.raises(ValueError, match="stores id:int"):
        warehouse.table(replace(APPEND_ONLY_SPEC, columns="id string"))
    with pytest.raises(ValueError, match="has no columns"):
        warehouse.table(APPEND_ONLY_SPEC).append(
            make_dataframe(spark, "colour string", [("red",)])
        )


def test_reset_empties_table_unless_protected(warehouse, rows):
    protected_spec = replace(APPEND_ONLY_SPEC, name="protected", protected=True)
    for spec in (APPEND_ONLY_SPEC, protected_spec):
        warehouse.table(spec).append(rows((1, "a")))
    warehouse.reset(APPEND_ONLY_SPEC)
    with pytest.raises(ProtectedTableError):
        warehouse.reset(protected_spec)
    assert_table_rows(reopen_warehouse(warehouse), APPEND_ONLY_SPEC, [])
    assert_table_rows(warehouse, protected_spec, [(1, "a")])


def test_replaced_table_rejects_streaming_and_change_feed_reads(warehouse, rows):
    table = warehouse.table(APPEND_ONLY_SPEC)
    table.append(rows((1, "a")))
    table.replace(rows((2, "b")))
    with pytest.raises(ValueError, match="not append-only"):
        table.read_stream("anyone")
    with pytest.raises(ValueError, match="read the table anew"):
        table.changes(after=1)


def test_database_location_mismatch_raises(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="lies in"):
        Warehouse(spark, str(tmp_path), warehouse.database)
