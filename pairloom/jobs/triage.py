"""Jobs that quarantine invalid messages for investigation. Every output path must be new."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pairloom.functions.pairing import in_range, pair_key
from pairloom.operators.ingest import decode_events, get_dead_letters_with_reasons
from pairloom.operators.matching import with_pair_sum
from pairloom.operators.pair_topics import (
    validate_pair_messages,
    count_pair_payloads,
    summarize_verdicts,
)
from pairloom.sources.folders import write_new


def write_dead_letters(messages: DataFrame, path: str) -> DataFrame:
    """Write undecodable messages unchanged, partitioned by reason, and read them back."""
    return write_new(get_dead_letters_with_reasons(messages), path, ["reason"])


def route_by_range(messages: DataFrame, pair_sum: int, path: str) -> DataFrame:
    """Write each message to one of three partitions in a single pass, and read them back.

    The ``output`` column is 'events' for in-range numbers, which get a ``pair_key``; 'quarantine'
    for out-of-range numbers, whose ``side`` is 'below' or 'above'; and 'dead_letters' for
    undecodable messages. Only dead letters keep their ``payload``.
    """
    num = col("num")
    output = (
        when(num.isNull(), "dead_letters")
        .when(in_range(), "events")
        .otherwise("quarantine")
    )
    routed = with_pair_sum(decode_events(messages), pair_sum).withColumns(
        {
            "payload": when(num.isNull(), col("payload")),
            "pair_key": when(in_range(), pair_key()),
            "side": when(num < 0, "below").when(~in_range(), "above"),
            "output": output,
        }
    )
    return write_new(routed, path, ["output"])


def audit_pair_topics(messages: DataFrame, jobs: DataFrame, path: str) -> DataFrame:
    """Write distinct invalid pair messages with their verdicts; return counts for all verdicts."""
    write_new(
        validate_pair_messages(messages, jobs)
        .filter(col("verdict") != "ok")
        .distinct(),
        path,
    )
    return summarize_verdicts(
        validate_pair_messages(count_pair_payloads(messages), jobs)
    )
