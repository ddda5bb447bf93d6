"""Generate raw messages in the producers' wire format, for feeds and load tests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from pairloom.functions import draws
from pairloom.functions.arithmetic import MICROS_PER_SECOND, div
from pairloom.functions.payloads import encode_number_payload, encode_message_key
from pairloom.operators.fanout import repeat_rows
from pairloom.operators.scans import with_running_sums, with_blocks
from pairloom.settings import MAX_PRODUCED_NUMBER, PRODUCER_DEFAULTS, check_probability


def validate_runs(runs: DataFrame) -> DataFrame:
    """Fill null settings with defaults and add a ``refusal`` reason for invalid settings."""
    lower = col("lower_bound")
    upper = col("upper_bound")
    validation_error = (
        when(
            ~((lower >= 0) & (lower <= upper) & (upper <= MAX_PRODUCED_NUMBER)),
            "bad_bounds",
        )
        .when(~col("corrupt_probability").between(0, 1), "bad_probability")
        .when(col("events_per_second") < 1, "bad_rate")
    )
    filled_settings = {
        name: coalesce(name, lit(value)) for name, value in PRODUCER_DEFAULTS.items()
    }
    return runs.withColumns(filled_settings).withColumn("refusal", validation_error)


def split_invalid_runs(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split producer runs into valid runs and invalid runs with a ``refusal`` reason."""
    validated = validate_runs(runs)
    is_valid = col("refusal").isNull()
    return validated.filter(is_valid).drop("refusal"), validated.filter(~is_valid)


def generate_random_messages(message_specs: DataFrame, seed: int) -> DataFrame:
    """Add ``msg_key`` and a random ``payload`` to rows with a run's settings and a ``msg_no``."""
    row_hash = draws.row_hash(seed, "run_id", "msg_no")
    number = draws.uniform_integer(row_hash, col("lower_bound"), col("upper_bound"))
    is_corrupted = draws.bernoulli_trial(row_hash, col("corrupt_probability"))
    return message_specs.withColumns(
        {
            "msg_key": encode_message_key(col("msg_no")),
            "payload": _corrupt_payload_if(
                is_corrupted, row_hash, encode_number_payload(number)
            ),
        }
    )


def generate_messages(runs: DataFrame, seed: int) -> DataFrame:
    """Generate ``message_count`` messages for each valid run.

    ``due_micros`` is the scheduled send time relative to the start of the run, based on its rate.
    """
    valid_runs, _ = split_invalid_runs(runs)
    message_specs = repeat_rows(valid_runs, "message_count").withColumnRenamed(
        "copy_no", "msg_no"
    )
    due_micros = div((col("msg_no") + 1) * MICROS_PER_SECOND, col("events_per_second"))
    return generate_random_messages(message_specs, seed).select(
        "run_id", "msg_no", "msg_key", due_micros.alias("due_micros"), "payload"
    )


def inject_corruption(
    messages: DataFrame, probability: float, id_cols: Sequence[str], seed: int
) -> DataFrame:
    """Corrupt each ``payload`` with the given probability and flag it as ``corrupted``.

    ``id_cols`` identify a message; rows with the same values are corrupted identically.
    """
    row_hash = draws.row_hash(seed, *id_cols)
    is_corrupted = draws.bernoulli_trial(row_hash, check_probability(probability))
    return messages.withColumns(
        {
            "corrupted": is_corrupted,
            "payload": _corrupt_payload_if(is_corrupted, row_hash, col("payload")),
        }
    )


def _corrupt_payload_if(condition: Column, row_hash: Column, payload: Column) -> Column:
    return when(condition, draws.random_junk_payload(row_hash)).otherwise(payload)


def build_keyed_messages(events: DataFrame) -> DataFrame:
    """Build one message per event, keyed ``Key 0``, ``Key 1``, ... in each topic's ``seq`` order."""
    numbered = with_running_sums(
        with_blocks(events, "seq"), ["topic"], ["seq"], {"sent": lit(1)}
    )
    return numbered.select(
        "topic",
        encode_message_key(col("sent") - 1).alias("msg_key"),
        encode_number_payload(col("num")).alias("payload"),
    )
