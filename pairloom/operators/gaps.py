"""Find what is missing from a topic: holes in its offsets and sends that never arrived."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from pairloom.functions.payloads import parse_key_counter
from pairloom.operators.fanout import optimization_barrier
from pairloom.operators.ingest import POSITION_COLUMNS
from pairloom.operators.scans import with_preceding_max, with_blocks
from pairloom.sources.folders import materialize

_GAP_COLUMNS = ["first_missing", "last_missing", "missing"]
_LAST_BIT = 63


def find_missing_ranges(
    present: DataFrame, key: str, start: int | None = None
) -> DataFrame:
    """The stretches of integers that are absent between a key's :func:`present_stretches`.

    A key's values are expected from ``start`` on or, without that, from its smallest.
    """
    expected = coalesce(col("reached") + 1, lit(start))
    return (
        with_preceding_max(
            with_blocks(present, "first"), [key], ["first"], {"reached": col("last")}
        )
        .filter(expected < col("first"))
        .select(key, expected, col("first") - 1, col("first") - expected)
        .toDF(key, *_GAP_COLUMNS)
    )


def find_present_ranges(rows: DataFrame, key: str, value: str) -> DataFrame:
    """A stored table with the ``first`` and ``last`` of each run of up to 64 consecutive values.

    Values are folded into the bits of 64-bit words before the shuffle, and copies fold with them.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), col(value).bitwiseAND(_LAST_BIT)
    )
    words = rows.groupBy(key, col(value).bitwiseAND(~_LAST_BIT).alias("base")).agg(
        bit_or(bit).alias("bits")
    )
    edges = arrays_zip(
        _range_boundary_bits(shiftleft("bits", 1), of_full_word=0).alias("first"),
        _range_boundary_bits(
            shiftrightunsigned("bits", 1), of_full_word=_LAST_BIT
        ).alias("last"),
    )
    runs = words.select(key, "base", inline(edges))
    ends = ((col("base") + col(end)).alias(end) for end in ("first", "last"))
    return materialize(runs.select(key, *ends), "stretches")


def _range_boundary_bits(neighbours: Column, of_full_word: int) -> Column:
    """The places of the set bits whose neighbour on one side is not set."""
    edges = col("bits").bitwiseAND(bitwise_not(neighbours))
    places = F.filter(sequence(lit(0), lit(_LAST_BIT)), lambda n: getbit(edges, n) == 1)
    return when(col("bits") == -1, lit([of_full_word])).otherwise(places)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """The holes in each partition's offsets, with the times of the records on either side."""
    present = find_present_ranges(messages, *POSITION_COLUMNS)
    # Stored gaps have a known size. While they are few, their times are fetched without a shuffle.
    gaps = materialize(find_missing_ranges(present, "partition_id"), "gaps")
    borders = explode(array(col("first_missing") - 1, col("last_missing") + 1))
    return (
        gaps.withColumn("msg_offset", borders)
        .join(messages, POSITION_COLUMNS)
        .groupBy("partition_id", *_GAP_COLUMNS)
        .agg(
            min_by("appended_at", "msg_offset").alias("before_at"),
            max_by("appended_at", "msg_offset").alias("after_at"),
        )
    )


def lost_sends(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """The stretches of key counters that a run used up but that no message shows."""
    shown = (
        messages.filter(col("run_id").isNotNull())
        .select(
            "run_id",
            optimization_barrier(parse_key_counter(col("msg_key"))).alias("counter"),
        )
        .filter(col("counter").isNotNull())
    )
    present = find_present_ranges(shown, "run_id", "counter")
    highest = present.groupBy("run_id").agg(F.max("last").alias("highest"))
    # The counter after a run's last send acts as shown, so that losses at the end become a gap.
    ends = (
        runs.join(highest, "run_id", "left")
        .filter(col("message_count") > zeroifnull("highest"))
        .selectExpr("run_id", "message_count AS first", "message_count AS last")
    )
    return find_missing_ranges(present.unionByName(ends), "run_id", start=0)
