"""Pair numbers within one-hour tumbling event-time windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairloom.functions.arithmetic import hour_start
from pairloom.jobs.matcher import Matcher
from pairloom.operators.matching import assign_to_jobs
from pairloom.operators.totals import union_and_sum
from pairloom.sources.stores import AppendLog, KeyedTable, parse_column_names
from pairloom.streaming.base import StreamJob

_WINDOW_SCHEMA = "job_id BIGINT, window_start TIMESTAMP_NTZ"
_LATE_EVENT_SCHEMA = f"{_WINDOW_SCHEMA}, seq LONG, num LONG, event_time TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ"


class WindowedPairing(StreamJob):
    """Maintains hourly window totals per job and routes late events to a separate log.

    An event is late if it arrives more than ``grace`` after the end of its window. Lateness is based
    on its event time and arrival time rather than a watermark, so results do not depend on batch
    boundaries and a replay matches the live run.

    If arrival times are guaranteed to be out of order by at most ``clock_slack``, unmatched numbers
    are evicted from the state once their window can no longer receive on-time events.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        jobs: DataFrame,
        grace: timedelta = timedelta(minutes=10),
        clock_slack: timedelta | None = None,
    ):
        super().__init__(spark, folder, grace_seconds=grace.total_seconds())
        self.jobs = jobs
        self.open_for = timedelta(hours=1) + grace
        self.clock_slack = clock_slack
        self.matcher = Matcher(spark, f"{folder}/balances", _WINDOW_SCHEMA)
        self.late_events = AppendLog(spark, f"{folder}/late_events", _LATE_EVENT_SCHEMA)
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            _WINDOW_SCHEMA,
            "on_time BIGINT, late BIGINT, pairs BIGINT, unmatched BIGINT",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timestamped = stream.filter(col("event_time").isNotNull())
        return timestamped.withColumn("window_start", hour_start(col("event_time")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        window_keys = parse_column_names(_WINDOW_SCHEMA)
        job_events = assign_to_jobs(batch, self.jobs)
        is_late = col("arrived_at") - col("window_start") > self.open_for
        self.late_events.append(
            job_events.filter(is_late).select(parse_column_names(_LATE_EVENT_SCHEMA)),
            batch_id,
        )
        late_counts = self.late_events.read([batch_id]).select(
            *window_keys, lit(1).alias("late")
        )
        on_time_counts = self.matcher.advance(
            job_events.filter(~is_late), batch_id
        ).selectExpr(
            *window_keys,
            "arrivals AS on_time",
            "pairs",
            "arrivals - 2 * pairs AS unmatched",
        )
        self.windows.add(
            union_and_sum(window_keys, on_time_counts, late_counts), batch_id
        )
        if self.clock_slack is not None:
            window_age = batch.agg(F.max("arrived_at")).scalar() - col("window_start")
            is_open = window_age.isNull() | (
                window_age <= self.open_for + self.clock_slack
            )
            self.matcher.table.compact(batch_id, keep=is_open)
