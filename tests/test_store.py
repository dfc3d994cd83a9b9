from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellmeter import storage
from cellmeter.sinks.store import Store, Table, partition_by_value
from tests.support import assert_same_rows

DAYS = Table("days", "day int, key string, value int", partition_by_value("day"))
NOTES = Table("notes", "key string")


def add_values(rows):
    return rows.groupBy("day", "key").agg(F.sum("value").alias("value"))


SUMS = Table(
    "sums",
    "day int, key bigint, value bigint",
    partition_by_value("day"),
    combine=add_values,
)


def increment_keys(store, keys: range, day: int = 1) -> None:
    increments_df = store.spark.range(keys.start, keys.stop).selectExpr(
        f"{day} AS day", "id AS key", "1L AS value"
    )
    with store.change() as txn:
        txn.merge(SUMS, increments_df)


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.change() as txn:
        txn.append(
            DAYS,
            spark.createDataFrame(
                [(1, "a", 1), (2, "a", 2), (2, "b", 3), (None, "c", 4)], DAYS.schema
            ),
        )
    return store


def test_replace_overwrites_only_affected_partitions(spark, store):
    before = store.folders(DAYS)
    with store.change() as txn:
        updates_df = spark.createDataFrame(
            [(2, "a", 20), (2, "b", 3), (3, "a", 30)], DAYS.schema
        )
        txn.replace(DAYS, updates_df, DAYS.parts_of(updates_df))
    assert_same_rows(
        store.read(DAYS),
        [(1, "a", 1), (2, "a", 20), (2, "b", 3), (3, "a", 30), (None, "c", 4)],
    )
    assert {
        partition
        for partition, folders in store.folders(DAYS).items()
        if folders != before.get(partition)
    } == {"2", "3"}


def test_batch_is_visible_to_readers_only_after_commit(spark, store):
    snapshot_df = store.read(DAYS)
    with store.change() as txn:
        txn.replace(DAYS, store.read(DAYS, ["1"]), ["1", "2", "none"])
        txn.append(NOTES, spark.createDataFrame([("done",)], NOTES.schema))
        txn.progress["step"] = 1
        assert (
            store.read(DAYS).count(),
            store.read(NOTES).count(),
            store.progress,
        ) == (4, 0, {})
    assert (store.read(DAYS).count(), store.read(NOTES).count(), store.progress) == (
        1,
        1,
        {"step": 1},
    )
    assert snapshot_df.count() == 4
    assert len(store.retired_folders()) == 1


def test_compaction_rewrites_only_fragmented_partitions(spark, store):
    for value in range(3):
        with store.change() as txn:
            txn.append(DAYS, spark.createDataFrame([(1, "z", value)], DAYS.schema))
    rows = store.read(DAYS).collect()
    before = store.folders(DAYS)
    store.compact(DAYS, max_folders=2)
    assert_same_rows(store.read(DAYS), rows)
    assert (
        len(store.folders(DAYS)["1"]) == 1 and store.folders(DAYS)["2"] == before["2"]
    )


def test_merge_of_similar_size_upserts_into_base_files(store):
    increment_keys(store, range(4), day=2)
    increment_keys(store, range(4))
    before = store.folders(SUMS)
    increment_keys(store, range(3, 5))
    after = store.folders(SUMS)
    assert after["2"] == before["2"]
    assert_same_rows(
        SUMS.read(store.spark, after["1"]),
        [(1, key, 1 + (key == 3)) for key in range(5)],
    )


def test_small_merges_defer_base_rewrite_until_deltas_accumulate(store):
    increment_keys(store, range(100))
    (base_folder,) = store.folders(SUMS)["1"]
    for batch_count in (1, 2):
        increment_keys(store, range(95, 105))
        assert store.folders(SUMS)["1"][:-1] == [base_folder]
        assert_same_rows(
            store.read(SUMS),
            [(1, key, (key < 100) + batch_count * (key >= 95)) for key in range(105)],
        )
    increment_keys(store, range(95, 105))
    (compacted_folder,) = store.folders(SUMS)["1"]
    assert_same_rows(
        SUMS.read(store.spark, [compacted_folder]),
        [(1, key, (key < 100) + 3 * (key >= 95)) for key in range(105)],
    )


def test_compaction_merges_pending_deltas(store):
    increment_keys(store, range(10))
    increment_keys(store, range(1))
    store.compact(SUMS)
    assert_same_rows(
        SUMS.read(store.spark, store.folders(SUMS)["1"]),
        [(1, key, 1 + (key == 0)) for key in range(10)],
    )


def test_repeated_appends_trigger_auto_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("cellmeter.sinks.store.GATHER_COUNT", 3)
    folder_counts = []
    for i in range(10):
        with store.change() as txn:
            txn.append(
                NOTES,
                spark.range(i, i + 1, numPartitions=1).selectExpr("string(id) AS key"),
            )
        folder_counts.append(len(store.folders(NOTES)["all"]))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 3, 2]
    assert_same_rows(store.read(NOTES), [(str(i),) for i in range(10)])


def test_reader_sees_commits_from_another_writer(spark, store):
    reader = Store(spark, store.root)
    assert reader.progress == {}
    for step in range(2):
        with store.change() as txn:
            txn.progress["step"] = step
    assert reader.progress == {"step": 1}


def test_reader_requires_only_latest_manifest(spark, store, tmp_path):
    reader = Store(spark, store.root)
    assert reader.progress == {}
    for step in range(2):
        with store.change() as txn:
            txn.progress["step"] = step
    for manifest in sorted(tmp_path.glob("manifests/*.json"))[:-1]:
        manifest.unlink()
    assert reader.progress == Store(spark, store.root).progress == {"step": 1}


def test_retired_folders_is_empty_when_root_is_not_a_store(spark, tmp_path):
    (tmp_path / "data" / "precious").mkdir(parents=True)
    assert Store(spark, str(tmp_path)).retired_folders() == []


def test_concurrent_writer_cannot_overwrite_first_commit(store):
    with pytest.raises(FileExistsError), store.change() as stale_txn:
        stale_txn.progress["writer"] = "late"
        with store.change() as winning_txn:
            winning_txn.progress["writer"] = "early"
    assert store.progress == {"writer": "early"}


def test_materialize_writes_to_checkpoint_directory(spark):
    (file_path,) = storage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_directory_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(session, "rows")
