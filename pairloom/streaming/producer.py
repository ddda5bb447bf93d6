"""Publish generated messages to a raw topic at a fixed rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pairloom.operators.generation import validate_runs, generate_random_messages
from pairloom.settings import DEFAULT_SEED, PRODUCER_DEFAULTS
from pairloom.sources.topics import Topic
from pairloom.streaming.base import StreamJob


def generate_message_stream(
    spark: SparkSession, seed: int = DEFAULT_SEED, **settings: float
) -> DataFrame:
    """Return an unbounded stream of numbered messages. ``settings`` override producer defaults."""
    if unknown_keys := settings.keys() - PRODUCER_DEFAULTS.keys():
        raise ValueError(f"unknown producer settings: {sorted(unknown_keys)}")
    run_columns = {
        name: lit(value) for name, value in {**PRODUCER_DEFAULTS, **settings}.items()
    }
    run_columns |= {
        name: run_columns[name].cast("long") for name in ("lower_bound", "upper_bound")
    }
    if error := validate_runs(spark.range(1).withColumns(run_columns)).first().refusal:
        raise ValueError(f"impossible producer settings ({error}): {settings}")
    rate = settings.get("events_per_second", PRODUCER_DEFAULTS["events_per_second"])
    rate_stream = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    message_specs = rate_stream.select(
        lit(0).alias("run_id"), col("value").alias("msg_no")
    ).withColumns(run_columns)
    return generate_random_messages(message_specs, seed).select("msg_key", "payload")


class Publisher(StreamJob):
    """Appends a stream of keyed messages to a topic."""

    def __init__(self, spark: SparkSession, folder: str, topic: Topic):
        super().__init__(spark, folder)
        self.topic = topic

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("msg_key", "payload")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.topic.publish(batch, self.label(batch_id))
