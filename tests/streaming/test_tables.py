import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import create_df, measured, collect_sorted_rows
from tidemark.storage import SharedPath
from tidemark.streaming.tables import (
    AppendTable,
    BatchMetadataStore,
    KeyedTable,
    SnapshotTable,
)

SCHEMA = "key string, value long"


@pytest.fixture
def folder(spark, tmp_path):
    return SharedPath(spark, tmp_path)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA)


@pytest.mark.parametrize("split_by", [None, "key"])
def test_append_is_idempotent_per_batch(spark, folder, rows, split_by):
    table = AppendTable(folder, SCHEMA, split_by)
    assert table.read().isEmpty()
    table.append(rows(("a", 1), (None, 2)), 0)
    for _ in range(2):
        table.append(rows(("a", 3)), 1)
    table.append(rows(), 2)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 3), (None, 2)]
    assert collect_sorted_rows(table.read(before=1)) == [("a", 1), (None, 2)]
    assert spark.read.parquet(str(folder)).count() == 3


def test_retry_completes_partially_committed_batch(folder, rows):
    table = AppendTable(folder, SCHEMA, split_by="key")
    table.append(rows(("a", 1)), 0)
    table.append(rows(("a", 1), ("b", 2)), 0)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_failed_write_commits_no_rows(folder, rows):
    table = AppendTable(folder, SCHEMA)
    failing_df = (
        rows(("a", 0), ("b", 1))
        .repartition(2)
        .withColumn("value", lit(1) % col("value"))
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, 0)
    assert table.read().isEmpty()


def test_replace_overwrites_entire_snapshot(folder, rows):
    table = SnapshotTable(folder, SCHEMA)
    assert not table.exists()
    assert table.read().isEmpty()
    table.replace(rows(("a", 1), ("b", 1)))
    table.replace(table.read().filter("key = 'b'"))
    assert collect_sorted_rows(table.read()) == [("b", 1)]
    assert table.read(before=1).count() == 2


def test_expires_only_snapshot_versions_from_current_run(folder, rows):
    SnapshotTable(folder, SCHEMA).replace(rows())
    table = SnapshotTable(folder, SCHEMA)
    for _ in range(4):
        table.replace(rows())
    assert folder.numbers("batch=") == [0, 3, 4]


def test_upserts_survive_compaction_and_replay(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"], fan_in=2)
    expected = {}
    for batch_id, key in enumerate(["a", None, "a", "b", None, "c", "a"]):
        value = None if batch_id == 4 else batch_id
        previous_state = dict(expected)
        expected[key] = value
        for _ in range(2):
            table.upsert(rows((key, value)), batch_id)
        assert dict(collect_sorted_rows(table.read(before=batch_id))) == previous_state
    assert dict(collect_sorted_rows(table.read())) == expected
    lookup_keys_df = rows((None, 0), ("b", 0)).select("key")
    assert collect_sorted_rows(table.lookup(lookup_keys_df, before=7)) == [
        ("b", 3),
        (None, None),
    ]


@pytest.mark.parametrize("feed_batches, oldest", [(None, 0), (8, 15), (0, 21)])
def test_compaction_rewrites_only_its_layers_and_retains_change_feed(
    folder, rows, feed_batches, oldest
):
    table = KeyedTable(folder, SCHEMA, ["key"], fan_in=3, feed_batches=feed_batches)
    for batch_id in range(25):
        table.upsert(rows((str(batch_id), batch_id)), batch_id)
    assert collect_sorted_rows(table.read(), "value") == list(zip(range(25)))
    compacted_df = folder.spark.read.parquet(f"{folder}/merged_by_3")
    assert collect_sorted_rows(compacted_df.groupBy("batch").count()) == [
        (8, 9),
        (17, 9),
        (20, 3),
        (23, 3),
    ]
    change_feed_df = folder.spark.read.parquet(f"{folder}/changes")
    assert collect_sorted_rows(change_feed_df, "value") == list(zip(range(oldest, 25)))


def test_add_is_idempotent_and_ignores_null_values(folder, rows):
    table = KeyedTable(folder, SCHEMA, ["key"])
    table.add(rows(("a", 1), ("b", None), ("c", None), ("d", 4), (None, 5)), 0)
    for _ in range(2):
        table.add(rows(("a", None), ("b", 2), ("c", None), (None, 5)), 1)
    assert dict(collect_sorted_rows(table.read())) == {
        "a": 1,
        "b": 2,
        "c": None,
        "d": 4,
        None: 10,
    }
    assert "d" not in dict(collect_sorted_rows(table.changed(1)))


@pytest.mark.usefixtures("no_broadcast")
def test_small_batch_avoids_full_table_scan(spark, tmp_path, folder, rows):
    table = KeyedTable(folder / "table", SCHEMA, ["key"])
    permuted_df = spark.range(1_000_000, numPartitions=1).selectExpr(
        "id * 7919 % 1000000 as value"
    )
    table.upsert(
        permuted_df.selectExpr("nullif(lpad(value, 6, '0'), '000000') as key", "value"),
        0,
    )
    updated_ids = [0, 17, *range(900_000, 900_100)]
    increments_df = rows(*((f"{n:06}" if n else None, 1) for n in updated_ids))
    with measured(spark, tmp_path) as metrics:
        table.add(increments_df, 1)
    assert collect_sorted_rows(table.changed(1), "value") == [
        (n + 1,) for n in updated_ids
    ]
    assert metrics["rows_read"] < 70_000


def test_metadata_store_returns_same_value_for_replayed_batch(folder):
    store = BatchMetadataStore(folder, initial={"count": 0})
    for batch_id in [0, 1, 2, 2, 3]:
        assert store.before(batch_id) == {"count": batch_id}
        store.save({"count": batch_id + 1}, batch_id)
    assert folder.numbers("batch=") == [2, 3]
