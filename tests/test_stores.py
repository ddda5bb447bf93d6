import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from pairloom.sources import batches
from pairloom.sources.folders import new_work_folder, pin_settings, write_new
from pairloom.sources.stores import AppendLog, KeyedTable, RoutedLogs
from pairloom.streaming.unique_log import DeduplicatedLog
from tests.awkward_tables import NAMES
from tests.helpers import assert_rows, make_df

ENTRY_SCHEMA = "key BIGINT, value BIGINT"


def test_append_is_idempotent_per_batch(spark, folder):
    log = AppendLog(spark, f"{folder}/log", ENTRY_SCHEMA)
    assert_rows(log.read(), [])
    for batch_id, value in [(0, 1), (0, 2), (1, 3)]:
        log.append(make_df(spark, ENTRY_SCHEMA, [(7, value)]), batch_id)
    assert_rows(log.read(), [(7, 1, 0), (7, 3, 1)])
    assert_rows(log.read([1, 5]), [(7, 3, 1)])


def test_failed_write_exposes_no_partial_data(spark, folder):
    log = AppendLog(spark, folder, ENTRY_SCHEMA)
    log.append(make_df(spark, ENTRY_SCHEMA, [(1, 1)]), 0)
    failing = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('lost'), id) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        log.append(failing, 1)
    assert log.batch_ids() == [0]
    assert_rows(spark.read.parquet(folder), [(1, 1, 0)])


def test_routed_logs_complete_partially_written_batch(spark, folder):
    logs = RoutedLogs(spark, folder, ENTRY_SCHEMA)
    logs["odd"].append(make_df(spark, ENTRY_SCHEMA, [(1, 1)]), 0)
    assert logs.last_batch_id() is None
    logs.append(
        make_df(
            spark, f"{ENTRY_SCHEMA}, output STRING", [(1, 1, "odd"), (2, 2, "even")]
        ),
        0,
    )
    assert_rows(logs["odd"].read(), [(1, 1, 0)])
    assert_rows(logs["even"].read(), [(2, 2, 0)])
    assert logs.last_batch_id() == 0


def test_keyed_table_upserts_match_reference_dict_at_every_version(spark, folder):
    table = KeyedTable(
        spark, folder, "key BIGINT", "value BIGINT", "value > 0", snapshot_every=2
    )
    updates = [{1: 5, 2: 6}, {1: 0, 3: 7}, {}, {2: None, 4: 1}, {1: 9}, {3: 8}]
    versions = [{}]
    for batch_id, batch in enumerate(updates):
        table.upsert(make_df(spark, ENTRY_SCHEMA, batch.items()), batch_id)
        versions.append(
            {key: value for key, value in (versions[-1] | batch).items() if value}
        )
    for before_batch_id, version in enumerate(versions):
        assert_rows(table.read(before_batch_id), list(version.items()))
    assert_rows(
        table.read(matching=make_df(spark, "key BIGINT", [(3,), (2,)])), [(3, 8)]
    )

    assert len(table.superseded_folders()) == 5
    for superseded_path in table.superseded_folders():
        shutil.rmtree(superseded_path)
    assert_rows(table.read(), list(versions[-1].items()))
    assert_rows(table.read(before=5), list(versions[-2].items()))


def test_filesystem_calls_per_batch_stay_bounded_as_history_grows(
    spark, folder, monkeypatch
):
    table = KeyedTable(spark, f"{folder}/table", "key BIGINT", "value BIGINT")
    logs = RoutedLogs(spark, f"{folder}/logs", ENTRY_SCHEMA)
    dedup_log = DeduplicatedLog(
        spark, f"{folder}/unique", ENTRY_SCHEMA, identity=["key"], page=col("key")
    )
    stores = [table.changes, table.snapshots, dedup_log.rows]
    for path in [f"{logs.path}/_complete", *(store.path for store in stores)]:
        for batch_id in range(2000):
            Path(path, f"batch={batch_id}").mkdir(parents=True)

    def run_batch(batch_id):
        df = make_df(spark, ENTRY_SCHEMA, [(1, 5)])
        table.add(df, batch_id)
        logs.append(df.withColumn("output", lit("all")), batch_id)
        return dedup_log.admit(df, batch_id).count(), logs.last_batch_id()

    assert run_batch(2000) == (1, 2000)
    table.compact(2000)
    listings, existence_checks = [], []
    monkeypatch.setattr(
        batches, "child_names", record_results(batches.child_names, listings)
    )
    monkeypatch.setattr(
        batches, "exists", record_results(batches.exists, existence_checks)
    )
    assert run_batch(2001) == (0, 2001)
    assert_rows(table.read(), [(1, 10)])
    assert not any(listings) and len(existence_checks) < 60


def record_results(func, results):
    def wrapper(*args):
        results.append(func(*args))
        return results[-1]

    return wrapper


def test_finds_batches_when_index_is_incomplete_or_corrupt(spark, folder):
    index = batches.BatchIndex(spark, folder)
    for batch_id in range(0, 200, 2):
        Path(index.entry(batch_id)).mkdir()
    index.announce(200)
    assert list(index.latest_first()) == list(range(198, -1, -2))
    assert (index.last(before=11), index.last(before=0)) == (10, None)
    # Deliberately corrupt the index file.
    Path(folder, "_recent.json").write_text("[1, 2")
    assert index.last() == 198


def test_keyed_table_add_is_idempotent_per_batch(spark, folder):
    table = KeyedTable(spark, folder, "key BIGINT", "value BIGINT")
    for batch_id in (0, 1, 1):
        table.add(make_df(spark, ENTRY_SCHEMA, [(0, 1), (batch_id + 1, 5)]), batch_id)
    assert_rows(table.read(), [(0, 2), (1, 5), (2, 5)])


def test_write_new_round_trips_partition_values_and_never_overwrites(spark, folder):
    df = make_df(spark, "n BIGINT, name STRING", enumerate(NAMES))
    assert_rows(write_new(df, f"{folder}/out", ["name"]), enumerate(NAMES))
    with pytest.raises(AnalysisException, match="already exists"):
        write_new(df, f"{folder}/out")


def test_pin_settings_rejects_changed_settings(spark, folder):
    assert pin_settings(spark, folder, size=1) == pin_settings(spark, folder, size=1)
    with pytest.raises(ValueError, match="was written with"):
        pin_settings(spark, folder, size=2)


def test_work_folder_is_under_checkpoint_dir(spark):
    assert Path(new_work_folder(spark, "x")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_work_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(conf={}, sparkContext=context), "x")
