"""Streaming jobs whose results depend on event order.

Rows may arrive in any order within a micro-batch, but each topic's ``seq`` must increase from
batch to batch.
"""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from pairloom.functions.arithmetic import MICROSECOND, epoch_micros
from pairloom.operators.alerts import track_alerts
from pairloom.operators.expiry import EVENT_COLUMNS, OUTCOME, expiring_outcomes
from pairloom.operators.lineage import get_ordered_job_events
from pairloom.operators.matching import JOB_KEY_COLUMNS, assign_to_jobs
from pairloom.operators.totals import union_by_name
from pairloom.session import cached, run_concurrently, rebalance_for_write
from pairloom.sources.stores import (
    AppendLog,
    KeyedTable,
    RoutedLogs,
    parse_column_names,
)
from pairloom.streaming.base import StreamJob

_JOB_KEY_SCHEMA = "job_id BIGINT, pair_sum BIGINT, pair_key BIGINT"
_ALERT_CHANGE_SCHEMA = f"{_JOB_KEY_SCHEMA}, seq BIGINT, kind STRING, waiting_num BIGINT"


class OrderedJob(StreamJob):
    """Base class that processes the configured jobs' events and fails on an out-of-order batch."""

    def __init__(
        self, spark: SparkSession, folder: str, jobs: DataFrame, **settings: object
    ):
        super().__init__(spark, folder, **settings)
        self.jobs = jobs
        self.progress = KeyedTable(
            spark,
            f"{folder}/progress",
            "topic STRING",
            "seq BIGINT, arrived_at TIMESTAMP_NTZ",
        )

    @abstractmethod
    def process_in_order(self, events: DataFrame, batch_id: int) -> None:
        """Process events that are guaranteed to follow those of all previous batches."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "topic", "num", "arrived_at")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_progress = self.progress.read(before=batch_id)
        if batch_id > 0:
            min_seqs = batch.groupBy("topic").agg(F.min("seq").alias("first_seq"))
            if (
                violation := min_seqs.join(previous_progress, "topic")
                .filter("first_seq <= seq")
                .first()
            ):
                raise ValueError(
                    f"{violation.topic}: seq {violation.first_seq} came after {violation.seq}"
                )
        by_topic = union_by_name(previous_progress, batch).groupBy("topic")
        new_progress = by_topic.agg(
            *(F.max(name).alias(name) for name in self.progress.values)
        )
        run_concurrently(
            self.spark,
            lambda: self.process_in_order(batch, batch_id),
            lambda: self.progress.upsert(new_progress, batch_id),
        )


class BacklogAlerts(OrderedJob):
    """Raises an alert when a key's backlog reaches ``threshold`` and clears it at zero."""

    def __init__(
        self, spark: SparkSession, folder: str, jobs: DataFrame, threshold: int = 10
    ):
        if threshold < 1:
            raise ValueError(f"the threshold must be at least 1, not {threshold}")
        super().__init__(spark, folder, jobs, threshold=threshold)
        self.threshold = threshold
        self.changes = AppendLog(spark, f"{folder}/alerts", _ALERT_CHANGE_SCHEMA)
        self.backlogs = KeyedTable(
            spark,
            f"{folder}/backlogs",
            _JOB_KEY_SCHEMA,
            "seq BIGINT, balance BIGINT, raised BOOLEAN",
            present="balance != 0",
        )

    def process_in_order(self, events: DataFrame, batch_id: int) -> None:
        job_events = get_ordered_job_events(events, self.jobs)
        previous_state = self.backlogs.read(
            before=batch_id, matching=job_events.select(*JOB_KEY_COLUMNS).distinct()
        )
        with cached(
            track_alerts(job_events, previous_state, self.threshold)
        ) as alert_states:
            changes = alert_states.filter(col("kind").isNotNull()).select(
                parse_column_names(_ALERT_CHANGE_SCHEMA)
            )
            self.changes.append(rebalance_for_write(changes), batch_id)
            self.backlogs.upsert(alert_states.filter("closing"), batch_id)


class PairingWithExpiry(OrderedJob):
    """Bounds the state by expiring unmatched events after a time to live (TTL), ``patience``.

    Expiry is checked when a later event arrives for the same key, or during a :meth:`sweep`. If
    arrival times are guaranteed to be out of order by at most ``clock_slack``, every micro-batch
    also evicts idle keys, without changing the final result.

    Paired and expired events are appended to separate logs. A third log holds snapshots of pending
    events, and only its latest step is current. Micro-batch n is step 2n; a sweep after it is
    step 2n + 1.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        jobs: DataFrame,
        patience: timedelta = timedelta(hours=1),
        clock_slack: timedelta | None = None,
    ):
        super().__init__(spark, folder, jobs, patience_seconds=patience.total_seconds())
        self.patience = patience
        self.clock_slack = clock_slack
        self.logs = RoutedLogs(spark, f"{folder}/events", OUTCOME)

    def process_in_order(self, events: DataFrame, batch_id: int) -> None:
        timestamped = events.withColumn("at", epoch_micros(col("arrived_at")))
        candidates = union_by_name(
            self.waiting(before=2 * batch_id), assign_to_jobs(timestamped, self.jobs)
        )
        routed = expiring_outcomes(candidates, self.patience).withColumnRenamed(
            "outcome", "output"
        )
        if self.clock_slack is not None:
            routed = self._expire_idle(routed, events, self.patience + self.clock_slack)
        self.logs.append(routed, 2 * batch_id)

    def sweep(self) -> None:
        """Expire events past their TTL as of the latest arrival. The stream must be stopped."""
        last_step = self.logs.last_batch_id()
        if last_step is not None and last_step % 2 == 0:
            pending = self.waiting().withColumn("output", lit("waiting"))
            routed = self._expire_idle(pending, self.progress.read(), self.patience)
            self.logs.append(routed, last_step + 1)

    @staticmethod
    def _expire_idle(
        routed: DataFrame, arrivals: DataFrame, ttl: timedelta
    ) -> DataFrame:
        """Mark pending events as expired if they are more than ``ttl`` behind the latest arrival."""
        (latest_micros,) = arrivals.agg(epoch_micros(F.max("arrived_at"))).first()
        output = col("output")
        is_expired = (output == "waiting") & (
            lit(latest_micros) - col("at") > ttl // MICROSECOND
        )
        return routed.withColumn(
            "output", when(is_expired, "expired").otherwise(output)
        )

    def waiting(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot of pending events, optionally ``before`` a given step."""
        step = self.logs.last_batch_id(before)
        return (
            self.logs["waiting"]
            .read([] if step is None else [step])
            .select(*EVENT_COLUMNS)
        )

    def outcomes(self) -> DataFrame:
        """Return the current outcome of every event: paired, expired or waiting."""
        events_by_outcome = {
            "paired": self.logs["paired"].read(),
            "expired": self.logs["expired"].read(),
            "waiting": self.waiting(),
        }
        labelled = (
            df.withColumn("outcome", lit(name))
            for name, df in events_by_outcome.items()
        )
        return union_by_name(*labelled).select(
            "job_id", "seq", "outcome", "partner_seq"
        )
