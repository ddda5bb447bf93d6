"""Validate and pair a raw topic one calendar day at a time."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    last,
    lit,
    zeroifnull,
)

from pairloom.functions.arithmetic import calendar_day, sum_if
from pairloom.jobs.matcher import Matcher
from pairloom.jobs.outputs import Outputs
from pairloom.operators.ingest import split_dead_letters, count_and_decode_payloads
from pairloom.operators.matching import take_events, explode_pair_keys
from pairloom.session import cached
from pairloom.settings import check_pair_sum
from pairloom.sources.batches import BatchIndex
from pairloom.sources.folders import (
    child_names,
    exists,
    new_work_folder,
    pin_settings,
    write_new,
    write_text,
)
from pairloom.sources.tables import DAY


class DailyPairing:
    """A daily job that carries unmatched numbers forward to later days in a balance table.

    Each day's pairs and dead letters are written under ``batch=<day>`` in their output. The
    table's change log is also the job's history, so retain it for as long as reports are needed.
    """

    def __init__(self, spark: SparkSession, folder: str, pair_sum: int):
        pin_settings(spark, folder, pair_sum=check_pair_sum(pair_sum))
        self.spark = spark
        self.folder = folder
        self.pair_sum = pair_sum
        self.outputs = Outputs.in_folder(folder)
        self.revisions = BatchIndex(spark, f"{folder}/revisions")

    @property
    def matcher(self) -> Matcher:
        """The matcher holding the current results and balances, from the latest revision if any."""
        revision = self.revisions.last()
        return self.matcher_in(
            self.folder if revision is None else self.revisions.entry(revision)
        )

    def matcher_in(self, folder: str) -> Matcher:
        return Matcher(self.spark, f"{folder}/balances")

    def run_day(self, messages: DataFrame, day: date) -> None:
        """Process the messages appended on ``day``. No-op if the day is already finished.

        If the messages come from a topic archive, only that day's partitions are read.
        """
        if self._is_open(day):
            with cached(
                count_and_decode_payloads(_with_day(messages).filter(col(DAY) == day))
            ) as payload_counts:
                self._close(day, payload_counts)

    def catch_up(self, messages: DataFrame) -> None:
        """Backfill all unfinished days in chronological order, scanning the messages only once."""
        unprocessed = _with_day(messages).filter(~col(DAY).isin(self.finished_days()))
        payload_counts = write_new(
            count_and_decode_payloads(unprocessed, DAY),
            new_work_folder(self.spark, "daily_tallies"),
            [DAY],
        )
        is_invalid = col("num").isNull()
        copies = col("copies")
        daily_totals = payload_counts.groupBy(DAY).agg(
            sum_if(~is_invalid, copies), sum_if(is_invalid, copies)
        )
        for day, event_count, dead_letter_count in sorted(daily_totals.collect()):
            if self._is_open(day):
                self._close(
                    day,
                    payload_counts.filter(col(DAY) == day).drop(DAY),
                    event_count // 2,
                    dead_letter_count,
                )

    def finished_days(self) -> list[date]:
        markers = child_names(self.spark, f"{self.folder}/finished", "day=")
        return sorted(date.fromisoformat(name.removeprefix("day=")) for name in markers)

    def report(self) -> DataFrame:
        """Return the arrivals, pairs and closing balance for each pair key and finished day."""
        batch_ids = lit([day.toordinal() for day in self.finished_days()]).cast(
            "array<long>"
        )
        days = self.spark.range(1).select(explode(batch_ids).alias("batch"))
        key_window = Window.partitionBy("pair_key").orderBy("batch")
        return (
            explode_pair_keys(days, self.pair_sum)
            .join(self.matcher.table.changes.read(), ["batch", "pair_key"], "left")
            .select(
                date_add(lit("0001-01-01"), col("batch").cast("int") - 1).alias(
                    "run_day"
                ),
                "pair_key",
                zeroifnull("arrivals").alias("arrivals"),
                zeroifnull("pairs").alias("pairs"),
                zeroifnull(last("balance", ignorenulls=True).over(key_window)).alias(
                    "balance"
                ),
            )
        )

    def _is_open(self, day: date) -> bool:
        """Check whether ``day`` still needs processing. Raise if it would run out of order."""
        if exists(self.spark, self._finish_marker(day)):
            return False
        if last_batch_id := self.matcher.table.changes.batches.last():
            last_started_day = date.fromordinal(last_batch_id)
            if day < last_started_day:
                raise ValueError(f"{day} cannot be processed after {last_started_day}")
            if day > last_started_day and not exists(
                self.spark, self._finish_marker(last_started_day)
            ):
                raise ValueError(
                    f"{last_started_day} was interrupted and has to be run again first"
                )
        return True

    def _close(
        self,
        day: date,
        payload_counts: DataFrame,
        pair_count: int | None = None,
        dead_letter_count: int | None = None,
    ) -> None:
        """Match, publish and mark a day finished. The optional output counts may be estimates."""
        decoded, rejected = split_dead_letters(payload_counts)
        events = take_events(decoded, self.pair_sum)
        match_results = self.matcher.advance(events, day.toordinal(), "copies")
        self.outputs.publish(
            match_results, rejected, day.isoformat(), pair_count, dead_letter_count
        )
        write_text(self.spark, self._finish_marker(day), "")

    def _finish_marker(self, day: date) -> str:
        return f"{self.folder}/finished/day={day}"


def day_number(day: Column) -> Column:
    """Return the batch ID for a day, equivalent to ``date.toordinal``."""
    return datediff(day, lit("0001-01-01")) + 1


def _with_day(messages: DataFrame) -> DataFrame:
    if DAY in messages.columns:
        return messages
    return messages.withColumn(DAY, calendar_day(col("appended_at")))
