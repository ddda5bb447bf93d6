"""Split any JSON stream into typed records and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from pairloom.operators.records import decode_records
from pairloom.sources.stores import RoutedLogs, parse_column_names
from pairloom.streaming.base import StreamJob


class TypedIngest(StreamJob):
    """Decodes each ``payload`` using ``record_type``, a DDL schema such as ``"k BIGINT"``.

    ``carried`` is the schema of passthrough columns, such as an ID, to include in both outputs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, record_type: str, carried: str = ""
    ):
        super().__init__(spark, folder, record_type=record_type, carried=carried)
        self.record_type = record_type
        self.carried = parse_column_names(carried)
        schema_prefix = f"{carried}, " if carried else ""
        record_schema = f"record STRUCT<{record_type}>"
        dead_letter_schema = "payload BINARY, error STRING"
        self.outputs = RoutedLogs(
            spark,
            f"{folder}/messages",
            f"{schema_prefix}{record_schema}, {dead_letter_schema}",
        )
        self.records = self.outputs.narrowed("records", schema_prefix + record_schema)
        self.dead_letters = self.outputs.narrowed(
            "dead_letters", schema_prefix + dead_letter_schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.carried, col("payload").cast("binary"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decode_failed = col("error").isNotNull()
        routing_columns = {
            "payload": when(decode_failed, col("payload")),
            "output": when(decode_failed, "dead_letters").otherwise("records"),
        }
        self.outputs.append(
            decode_records(batch, self.record_type).withColumns(routing_columns),
            batch_id,
        )
