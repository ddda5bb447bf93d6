"""Archive each raw topic record exactly once, regardless of duplicate or late deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, zeroifnull

from pairloom.functions.arithmetic import calendar_day
from pairloom.sources.stores import parse_column_names
from pairloom.sources.tables import DAY, RAW_MESSAGES
from pairloom.streaming.base import StreamJob
from pairloom.streaming.unique_log import DeduplicatedLog


class TopicArchive(StreamJob):
    """Copies a raw topic to an archive partitioned by day, preserving all columns in ``schema``."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str = RAW_MESSAGES.schema
    ):
        super().__init__(spark, folder, schema=schema)
        self.columns = parse_column_names(schema)
        self.log = DeduplicatedLog(
            spark, folder, f"{schema}, {DAY} DATE", partition_by=[DAY]
        )
        self.records = self.log.rows

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.columns, calendar_day(col("appended_at")).alias(DAY))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.log.admit(batch_df, batch_id)

    def inventory(self) -> DataFrame:
        """Summarize record counts, offset ranges and payload sizes per topic partition and day."""
        return (
            self.records.read()
            .groupBy("partition_id", DAY)
            .agg(
                count("*").alias("records"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count_if(col("payload").isNull()).alias("null_payloads"),
                zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
            )
        )
