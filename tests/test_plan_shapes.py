"""Tests for physical plan properties whose performance impact would not show on small data."""

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from pairloom.plans.catalog import QUERIES
from pairloom.session import broadcast_if_small
from pairloom.sources.tables import NUMBER_EVENTS
from pairloom.streaming.many_jobs import PairManyJobs
from tests import awkward_tables
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    at_minute,
    physical_plan,
    make_raw_rows,
)


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: physical_plan(QUERIES[name](spark, awkward_dir))


def test_keyed_events_decodes_once_without_shuffle(plan_of):
    plan = plan_of("keyed_events")
    assert plan.count("0123456789") == 1
    assert "Exchange" not in plan


def test_dump_restore_validates_line_encoding_once(plan_of):
    plan = plan_of("topic_dump_and_restore")
    assert (
        plan.count("isValid") == plan.count("from_json") == plan.count("FileScan") == 1
    )


def test_pairing_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("match_pairs")
    assert "ReadSchema: struct<payload:binary>" in plan
    assert "partial_count" in plan.rpartition("Exchange")[2]
    assert "Join" not in plan


def test_range_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(num,0)" in plan_of("pair_counts")


def test_broadcasts_only_within_row_limit(spark):
    small_df = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    for max_rows, strategy in [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]:
        joined = spark.range(10**9).join(broadcast_if_small(small_df, max_rows), "id")
        assert strategy in physical_plan(joined)


def test_review_sample_applies_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of("dead_letter_review_sample")
    )


@pytest.mark.parametrize(
    "name",
    [
        "running_balance",
        "pair_lineage",
        "waiting_events",
        "pair_wait_stats",
        "backlog_spells",
        "odd_sum_legacy_impact",
        "lost_sends",
    ],
)
def test_windows_are_partitioned_or_ordered_by_block(plan_of, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan_of(name)
    )
    assert windows and all("block#" in window for window in windows)


@pytest.mark.parametrize(
    "name",
    [
        "decode_pair_records",
        "pair_sum_sweep",
        "max_pairs_near_sum",
        "consumer_lag",
        "inject_corruption",
    ],
)
def test_plan_has_no_python_udfs_or_keyless_joins(plan_of, name):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan_of(name)
    )


@pytest.fixture
def plans_run(spark):
    """Run a query and return the final plans of all executions, including those at build time."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 30, 0), 30
        )
        return [executions.apply(n) for n in range(executions.size())]

    def run_query(name, data_dir):
        previous_ids = {e.executionId() for e in get_recent_executions()}
        QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()
        executions = (
            e for e in get_recent_executions() if e.executionId() not in previous_ids
        )
        return [e.physicalPlanDescription() for e in executions]

    return run_query


def count_scans(plan, table):
    """Count the scans of a table in a formatted plan, excluding the initial AQE plan."""
    tree, _, details = plan.partition("\n\n\n")
    nodes = re.findall(
        rf"^\((\d+)\) Scan parquet.*\n(?:.+\n)*?Location.*/{table}", details, re.M
    )
    return sum(f"({node})" in tree.partition("== Initial Plan ==")[0] for node in nodes)


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("frequent_dead_letters", "dlq_backlog", 1),
        ("consumer_lag", "raw_messages", 1),
        ("daily_pair_increments", "raw_messages", 1),
        # One scan collects the commits per slot, and a single-column scan lists the groups.
        ("time_to_commit", "offset_commits", 2),
        # One narrow scan finds block boundaries, one computes block totals, one processes events.
        ("running_balance", "number_events", 3),
        ("pair_key_skew", "number_events", 3),
    ],
)
def test_large_table_scan_count(plans_run, awkward_dir, name, table, scans):
    assert (
        sum(count_scans(plan, table) for plan in plans_run(name, awkward_dir)) == scans
    )


def test_commit_latency_shuffle_size_is_bounded_by_record_count(plans_run, folder):
    num_records, num_groups = 10_000, 10
    timestamps = (at_minute(0) + timedelta(milliseconds=n) for n in range(num_records))
    tables = {
        "raw_messages": [
            (0, n, 1, 1, None, b"1", ts, ts) for n, ts in enumerate(timestamps)
        ],
        "offset_commits": [
            (n, f"g{n}", 0, num_records, at_minute(1)) for n in range(num_groups)
        ],
    }
    awkward_tables.write(folder, tables)
    plans = "".join(plans_run("time_to_commit", folder))
    shuffle_row_counts = re.findall(r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plans)
    assert max(map(float, shuffle_row_counts)) <= num_records


def get_output_row_counts(spark, last_n, node_pattern):
    """Yield the output row count of each matching plan node in the `last_n` latest executions."""
    store = spark._jsparkSession.sharedState().statusStore()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for execution in as_java(
        store.executionsList(store.executionsCount() - last_n, last_n)
    ):
        metrics = as_java(store.executionMetrics(execution.executionId()).toSeq())
        metric_values = {entry._1(): entry._2() for entry in metrics}
        for node in as_java(store.planGraph(execution.executionId()).allNodes()):
            if re.match(node_pattern, node.desc()):
                accumulator_ids = {
                    m.name(): m.accumulatorId() for m in as_java(node.metrics())
                }
                yield int(
                    metric_values[accumulator_ids["number of output rows"]].replace(
                        ",", ""
                    )
                )


def test_adjacent_slots_share_one_commit_lookup_per_group(spark, plans_run, folder):
    slots = 1000
    tables = {
        "raw_messages": [
            (0, n, 1, 1, None, b"1", None, at_minute(10 * n)) for n in range(slots)
        ],
        "offset_commits": [
            (n, "g", 0, n + 1, at_minute(10 * n + 1)) for n in range(slots)
        ],
    }
    plans = plans_run("time_to_commit", awkward_tables.write(folder, tables))
    (num_lookups,) = get_output_row_counts(
        spark, len(plans), r"\w+Join \[partition_id#\w+\],"
    )
    assert num_lookups < slots / 10


@pytest.mark.parametrize(
    ("copied", "times", "folded"),
    [(100, 1, False), (150_000, 1, True), (1, 5_000, True)],
)
def test_late_messages_preaggregates_duplicates_only_to_avoid_oversized_tasks(
    plans_run, folder, copied, times, folded
):
    records = make_raw_rows([b"1"] * 150_000)
    awkward_tables.write(folder, {"raw_messages": records + records[:copied] * times})
    plans = "".join(plans_run("stream_late_messages", folder))
    assert bool(re.search("Keys.*payload", plans)) == folded


def test_pair_audit_excludes_payload_from_join_keys(plans_run, awkward_dir):
    assert not re.search(
        "Left keys.*payload", "".join(plans_run("pair_topic_audit", awkward_dir))
    )


def test_typed_ingest_uses_single_write_without_caching(plans_run, awkward_dir):
    plans = plans_run("stream_typed_ingest", awkward_dir)
    assert sum("InsertIntoHadoopFsRelation" in plan for plan in plans) == 1
    assert "InMemoryRelation" not in "".join(plans)


def test_stream_skips_backfilled_row_groups(spark, folder, monkeypatch):
    events = [(n, "t", [3, 9][n % 2], None, at_minute(n)) for n in range(3 * 1440)]
    awkward_tables.write(folder, {"pairing_jobs": [(1, "t", 12)]})
    path = NUMBER_EVENTS.path(folder)
    pq.write_table(
        make_arrow_table(NUMBER_EVENTS.schema, events), path, row_group_size=1440
    )
    original_backfill = PairManyJobs.backfill

    def backfill_then_corrupt_history(job, history):
        original_backfill(job, history)
        # Deliberately corrupt the first two days so that reading them again would fail.
        live_offset = (
            pq.read_metadata(path).row_group(2).column(0).dictionary_page_offset
        )
        with open(path, "r+b") as file:
            file.write(b"PAR1".ljust(live_offset, b"\xff"))

    monkeypatch.setattr(PairManyJobs, "backfill", backfill_then_corrupt_history)
    assert_rows(QUERIES["backfill_then_stream"](spark, folder), [(1, 3, 1440, 720, 0)])
