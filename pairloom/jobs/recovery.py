"""Recover consumer groups that kept their read positions but lost their waiting numbers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, zeroifnull

from pairloom.functions.pairing import remaining_balance, count_pairs
from pairloom.operators.consumers import (
    committed_positions,
    positions_for_partitions,
    aggregate_unread_segments,
    with_segments,
)
from pairloom.operators.fanout import expand_counts
from pairloom.operators.ingest import (
    decode_events,
    deduplicate_records,
    split_dead_letters,
)
from pairloom.operators.matching import (
    KEY_COLUMNS,
    count_sides,
    pair_messages,
    take_events,
    explode_pair_keys,
)
from pairloom.sources.folders import materialize, write_new

_SEGMENT = ["partition_id", "segment"]


@dataclass(frozen=True)
class Recovery:
    """The stored results of :func:`recover_groups`, each with a ``group_id`` column."""

    balances: DataFrame
    pairs: DataFrame
    dead_letters: DataFrame
    positions: DataFrame


def recover_groups(
    messages: DataFrame, commits: DataFrame, pair_sum: int, folder: str
) -> Recovery:
    """Advance every group to the end of the topic, writing only its pending output.

    State is rebuilt from the records a group has already consumed, without re-emitting their
    pairs. ``folder`` must be new. Positions are written last, so they mark a complete recovery.
    """
    committed = committed_positions(commits)
    payload_counts = (
        with_segments(deduplicate_records(messages, "payload"), committed)
        .groupBy(*_SEGMENT, "payload")
        .agg(count("*").alias("copies"), F.max("msg_offset").alias("last_offset"))
    )
    decoded_counts = materialize(decode_events(payload_counts), "segments")
    numbers, dead_letters = split_dead_letters(decoded_counts)
    positions = materialize(
        positions_for_partitions(decoded_counts, committed), "positions"
    )
    pending_dead_letters = (
        dead_letters.join(positions, "partition_id")
        .filter(col("segment") >= col("unread_from"))
        .select("group_id", "payload", "copies")
    )
    end_offsets = decoded_counts.groupBy("partition_id").agg(
        (F.max("last_offset") + 1).alias("end")
    )
    new_positions = positions.join(end_offsets, "partition_id").select(
        "group_id", "partition_id", greatest("next_offset", "end").alias("next_offset")
    )

    def write_output(name: str, df: DataFrame) -> DataFrame:
        return write_new(df, f"{folder}/{name}", ["group_id"])

    balances = write_output(
        "balances", _compute_group_balances(take_events(numbers, pair_sum), positions)
    )
    return Recovery(
        balances,
        write_output("pairs", pair_messages(balances, ["group_id"])),
        write_output("dead_letters", expand_counts(pending_dead_letters, "copies")),
        write_output("positions", new_positions),
    )


def _compute_group_balances(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute ``pairs_before``, pending ``pairs`` and the final ``balance`` per group and key."""
    segment_counts = count_sides(events, _SEGMENT, "copies")
    partition_counts = segment_counts.groupBy("partition_id", *KEY_COLUMNS).agg(
        F.sum("lows").alias("all_lows"), F.sum("highs").alias("all_highs")
    )
    group_keys = positions.join(partition_counts, "partition_id")
    unread_counts = aggregate_unread_segments(
        segment_counts,
        group_keys,
        KEY_COLUMNS,
        lows=F.sum("lows"),
        highs=F.sum("highs"),
    )
    lows = F.sum("all_lows")
    highs = F.sum("all_highs")
    pairs_before = count_pairs(
        lows - F.sum(zeroifnull("lows")), highs - F.sum(zeroifnull("highs"))
    )
    return unread_counts.groupBy("group_id", *KEY_COLUMNS).agg(
        pairs_before.alias("pairs_before"),
        (count_pairs(lows, highs) - pairs_before).alias("pairs"),
        remaining_balance(lows, highs).alias("balance"),
    )


def recovery_report(recovery: Recovery, commits: DataFrame, pair_sum: int) -> DataFrame:
    """Report pairs formed before and during recovery for each group and possible pair key."""
    return (
        explode_pair_keys(commits.select("group_id").distinct(), pair_sum)
        .join(recovery.balances, ["group_id", *KEY_COLUMNS], "left")
        .select(
            "group_id",
            col("pair_key").alias("low"),
            zeroifnull("pairs_before").alias("pairs_before"),
            zeroifnull("pairs").alias("pairs_owed"),
        )
    )
