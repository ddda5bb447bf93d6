"""Monitor a raw topic for late records, spikes in corrupt messages and producer activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    try_divide,
    when,
    window,
)

from pairloom.functions.arithmetic import MICROS_PER_SECOND, MICROSECOND, micros_between
from pairloom.functions.pairing import in_range
from pairloom.operators.ingest import POSITION_COLUMNS, decode_events
from pairloom.operators.matching import with_pair_sum
from pairloom.operators.scans import (
    before_here,
    with_preceding_max,
    up_to_here,
    with_blocks,
    block_window,
)
from pairloom.operators.totals import union_by_name
from pairloom.session import cached, run_concurrently, get_shuffle_partitions
from pairloom.settings import check_pair_sum
from pairloom.sources.stores import KeyedTable, RoutedLogs, parse_column_names
from pairloom.sources.tables import RAW_MESSAGES
from pairloom.streaming.base import LiveTable, StreamJob
from pairloom.streaming.unique_log import PAGE_BITS, DeduplicatedLog

# Above this ratio of duplicate to unique rows per task, deduplicate in a separate shuffle.
MAX_DUPLICATE_RATIO = 0.05


class LateMessages(StreamJob):
    """Classifies records as late or on time using a per-partition watermark.

    A record is late if its ``created_at`` is more than ``tolerance`` behind the high-water mark
    (``mark``), the maximum ``created_at`` at any lower offset. Records are deduplicated across all
    batches. New offsets in a partition must increase from batch to batch: a new record below the
    stored offset could invalidate classifications that are already written, so it fails the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: timedelta = timedelta(minutes=10),
        schema: str = RAW_MESSAGES.schema,
    ):
        super().__init__(
            spark, folder, tolerance_seconds=tolerance.total_seconds(), schema=schema
        )
        self.tolerance = tolerance
        self.columns = parse_column_names(schema)
        self.outputs = RoutedLogs(
            spark, f"{folder}/records", f"{schema}, behind_micros BIGINT"
        )
        self.seen = DeduplicatedLog(
            spark, f"{folder}/seen", "partition_id BIGINT, msg_offset BIGINT"
        )
        self.marks = KeyedTable(
            spark,
            f"{folder}/marks",
            "partition_id BIGINT",
            "reached BIGINT, mark TIMESTAMP_NTZ",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.columns)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.marks.read(before=batch_id)
        new_offsets = self.seen.admit(batch.select(*POSITION_COLUMNS), batch_id)
        if batch_id > 0:
            self._check_order(new_offsets, previous_state)
        state_columns = {"reached": col("msg_offset"), "mark": col("created_at")}
        max_exprs = [F.max(name).alias(name) for name in state_columns]
        records = batch.withColumn("block", shiftright("msg_offset", PAGE_BITS))
        by_page = records.withColumns(state_columns).groupBy("partition_id", "block")
        # Every scan of a micro-batch re-reads all columns from the source. Aggregate each page of
        # offsets once, then derive both the per-page and the stored high-water marks from that.
        with cached(
            by_page.agg(*max_exprs, count("*").alias("deliveries"))
        ) as page_stats:
            if self._has_many_copies(page_stats, batch_id):
                records = records.distinct()
            classified = self._judge(
                records, self._page_heads(page_stats, previous_state)
            )
            new_state = (
                union_by_name(previous_state, page_stats)
                .groupBy("partition_id")
                .agg(*max_exprs)
            )
            run_concurrently(
                self.spark,
                lambda: self.outputs.append(classified, batch_id),
                lambda: self.marks.upsert(new_state, batch_id),
            )

    def _has_many_copies(self, page_stats: DataFrame, batch_id: int) -> bool:
        """Check whether duplicates, evenly spread or skewed to one page, would overload a task."""
        total_rows, max_page_rows = page_stats.agg(
            F.sum("deliveries"), F.max("deliveries")
        ).first()
        if not total_rows:
            return False
        num_new_rows = self.seen.admitted(batch_id)
        num_tasks = get_shuffle_partitions(self.spark)
        avg_duplicates = (total_rows - num_new_rows) / num_tasks
        skewed_duplicates = max(max_page_rows - 2**PAGE_BITS, 0)
        return (
            avg_duplicates + skewed_duplicates
            > MAX_DUPLICATE_RATIO * num_new_rows / num_tasks
        )

    def _judge(self, records: DataFrame, seed_rows: DataFrame) -> DataFrame:
        """Classify new records in ``output``, dropping duplicates of already processed offsets."""
        preceding = before_here(block_window(["partition_id"], "msg_offset"))
        max_offset = F.max(coalesce("msg_offset", "reached")).over(preceding)
        lag_micros = micros_between(col("created_at"), col("mark"))
        output = when(lag_micros > self.tolerance // MICROSECOND, "late").otherwise(
            "on_time"
        )
        return (
            union_by_name(records, seed_rows.withColumnRenamed("mark", "created_at"))
            .withColumns(
                {"reached": max_offset, "mark": F.max("created_at").over(preceding)}
            )
            .filter(col("msg_offset").isNotNull())
            .filter(col("reached").isNull() | (col("msg_offset") > col("reached")))
            .select(
                *self.columns, lag_micros.alias("behind_micros"), output.alias("output")
            )
        )

    @staticmethod
    def _page_heads(page_stats: DataFrame, previous_state: DataFrame) -> DataFrame:
        """Return one seed row per page with the maximum offset and high-water mark preceding it.

        Seed rows have no ``msg_offset``, so each sorts before the records of its page.
        """
        blocks = with_blocks(page_stats.withColumnRenamed("block", "page"), "page")
        state_columns = {name: col(name) for name in ("reached", "mark")}
        seed_rows = with_preceding_max(
            blocks, ["partition_id"], ["page"], state_columns, previous_state
        )
        return seed_rows.select(
            "partition_id", col("page").alias("block"), *state_columns
        )

    @staticmethod
    def _check_order(new_offsets: DataFrame, previous_state: DataFrame) -> None:
        min_offsets = new_offsets.groupBy("partition_id").agg(
            F.min("msg_offset").alias("first_offset")
        )
        if (
            violation := min_offsets.join(previous_state, "partition_id")
            .filter("first_offset <= reached")
            .first()
        ):
            raise ValueError(
                f"partition {violation.partition_id}: offset {violation.first_offset}"
                f" came after {violation.reached}"
            )


class DeadLetterAlerts(LiveTable):
    """A live table of the dead-letter rate in ten-minute windows that slide by five minutes.

    A window is flagged if it has at least ``min_messages`` and a decode failure rate above
    ``1 / one_in``. Late records are never dropped; the state grows by only 288 windows a day.
    """

    keys = "window_start TIMESTAMP_NTZ"
    values = "messages LONG, dead_letters LONG, out_of_range LONG, dead_share DOUBLE, alert BOOLEAN"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pair_sum: int,
        min_messages: int = 20,
        one_in: int = 10,
    ):
        super().__init__(spark, folder, pair_sum=check_pair_sum(pair_sum))
        self.pair_sum = pair_sum
        self.min_messages = min_messages
        self.one_in = one_in

    def prepare(self, stream: DataFrame) -> DataFrame:
        message_count = col("messages")
        dead_letter_count = col("dead_letters")
        return (
            with_pair_sum(decode_events(stream), self.pair_sum)
            .groupBy(window("appended_at", "10 minutes", "5 minutes"))
            .agg(
                count("*").alias("messages"),
                count_if(col("num").isNull()).alias("dead_letters"),
                count_if(~in_range()).alias("out_of_range"),
            )
            .withColumns(
                {
                    "window_start": col("window.start"),
                    "dead_share": dead_letter_count / message_count,
                    "alert": (message_count >= self.min_messages)
                    & (dead_letter_count * self.one_in > message_count),
                }
            )
        )


class ProducerSessions(StreamJob):
    """Sessionizes each producer's records, splitting on inactivity longer than ``gap``.

    Spark's session windows would sort all records of a high-volume producer in one task and, since
    late records must not be dropped, re-emit every session in each batch. This job instead
    pre-aggregates to one span per producer and time bucket, and writes only changed sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=5)
    ):
        super().__init__(spark, folder, gap_seconds=gap.total_seconds())
        self.gap = gap
        self.seen = DeduplicatedLog(
            spark,
            f"{folder}/seen",
            "partition_id LONG, msg_offset LONG, producer_id LONG, appended_at TIMESTAMP_NTZ,"
            " failed BOOLEAN",
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/sessions",
            "producer_id BIGINT, first_at TIMESTAMP_NTZ",
            "last_at TIMESTAMP_NTZ, messages BIGINT, dead_letters BIGINT",
            present="messages > 0",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        decoded = decode_events(stream.filter(col("producer_id").isNotNull()))
        decode_failed = col("num").isNull().alias("failed")
        return decoded.select(
            *POSITION_COLUMNS, "producer_id", "appended_at", decode_failed
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A time bucket is no longer than the gap, so all its records belong to one session.
        time_bucket = window("appended_at", f"{self.gap // MICROSECOND} microseconds")
        new_spans = (
            self.seen.admit(batch, batch_id)
            .groupBy("producer_id", time_bucket)
            .agg(
                F.min("appended_at").alias("first_at"),
                F.max("appended_at").alias("last_at"),
                count("*").alias("messages"),
                count_if("failed").alias("dead_letters"),
            )
            .drop("window")
        )
        stored_sessions = self.table.read(
            before=batch_id, matching=new_spans.select("producer_id").distinct()
        )
        self.table.upsert(self._merge(stored_sessions, new_spans), batch_id)

    def _merge(self, stored_sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        spans = union_by_name(
            stored_sessions.withColumn("new", lit(False)),
            new_spans.withColumn("new", lit(True)),
        )
        window_spec = Window.partitionBy("producer_id").orderBy("first_at", "new")
        idle_time = col("first_at") - F.max("last_at").over(before_here(window_spec))
        is_session_start = coalesce(idle_time > self.gap, lit(True))
        session_start = F.max(when(col("opens"), col("first_at"))).over(
            up_to_here(window_spec)
        )
        sessionized = spans.withColumn("opens", is_session_start).withColumn(
            "start", session_start
        )
        changed_sessions = (
            sessionized.groupBy("producer_id", col("start").alias("first_at"))
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("messages").alias("messages"),
                F.sum("dead_letters").alias("dead_letters"),
                F.max("new").alias("changed"),
            )
            .filter("changed")
        )
        superseded = sessionized.filter(~col("new") & (col("first_at") != col("start")))
        return union_by_name(
            changed_sessions, superseded.select("producer_id", "first_at")
        )

    def sessions(self) -> DataFrame:
        """Return all sessions so far with their throughput in messages per second."""
        duration_seconds = (
            micros_between(col("first_at"), col("last_at")) / MICROS_PER_SECOND
        )
        rate = try_divide(col("messages") - 1, duration_seconds)
        return self.table.read().withColumn("per_second", rate)
