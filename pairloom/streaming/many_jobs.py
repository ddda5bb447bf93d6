"""Run multiple pairing jobs over one event stream in a single Spark query."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, when

from pairloom.jobs.matcher import OPENING_BATCH, Matcher
from pairloom.operators.matching import (
    JOB_KEY_COLUMNS,
    assign_to_jobs,
    filter_and_key_events,
    pair_messages,
    compute_pairs_and_balances,
    side_count_aggregates,
)
from pairloom.operators.saved_state import (
    count_carried_numbers,
    validate_balances,
    summarize_carryover_outcomes,
    split_invalid_balances,
)
from pairloom.session import cached
from pairloom.sources.folders import materialize, pin_settings, write_once
from pairloom.sources.stores import AppendLog
from pairloom.streaming.base import LiveTable, StreamJob

log = logging.getLogger(__name__)

REQUIRED_PARAMETERS = ("topic", "pair_sum", "pair_topic")


class PairManyJobs(StreamJob):
    """Appends the pair messages of all jobs to one log.

    Balances are keyed by job and pair sum, so changing a job's sum never reuses stale state.
    """

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame):
        super().__init__(spark, folder)
        self.jobs = jobs
        self.matcher = Matcher(spark, f"{folder}/balances", "job_id BIGINT")
        self.pairs = AppendLog(
            spark, f"{folder}/pairs", "job_id BIGINT, payload BINARY"
        )

    def backfill(self, history: DataFrame) -> None:
        """Pair historical events in batch. Unmatched events become the stream's initial state."""
        self._open_by("backfill")
        self.process(self.prepare(history), OPENING_BATCH)

    def restore(self, balance_log: DataFrame) -> None:
        """Restore saved balances, quarantining invalid entries in ``<folder>/set_aside``."""
        self._open_by("restore")
        with cached(validate_balances(balance_log, self.jobs)) as validated:
            valid_balances, invalid_balances = split_invalid_balances(validated)
            write_once(invalid_balances, f"{self.folder}/set_aside")
            self.matcher.open_with(valid_balances)

    def migrate(self, balance_log: DataFrame) -> DataFrame:
        """Initialize state from numbers saved under any pair sum and return the outcome of each.

        Numbers that match under their job's current sum are paired. The log is not modified.
        """
        self._open_by("migrate")
        carryover = materialize(
            count_carried_numbers(validate_balances(balance_log, self.jobs)), "carried"
        )
        match_results = self.matcher.advance(
            filter_and_key_events(carryover), OPENING_BATCH, "carried"
        )
        self.pairs.append(self._messages(match_results), OPENING_BATCH)
        return summarize_carryover_outcomes(carryover, match_results)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("topic", "num")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        match_results = self.matcher.advance(assign_to_jobs(batch, self.jobs), batch_id)
        self.pairs.append(self._messages(match_results), batch_id)

    def _messages(self, match_results: DataFrame) -> DataFrame:
        return pair_messages(match_results, ["job_id"])

    def _open_by(self, method: str) -> None:
        """Pin the job to one initialization method before its stream starts. Idempotent."""
        if self.matcher.table.changes.next_batch_id() > 0:
            raise ValueError(f"{self.folder} already holds balances of a stream")
        pin_settings(self.spark, f"{self.folder}/_opening", method=method)


class PublishManyJobs(PairManyJobs):
    """Writes pair messages partitioned by pair topic and job.

    Jobs missing a required parameter are skipped and recorded in ``<folder>/refused_jobs`` on
    each startup.
    """

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame):
        valid_jobs, invalid_jobs = split_invalid_jobs(jobs)
        super().__init__(spark, folder, valid_jobs)
        self.pairs = AppendLog(
            spark,
            f"{folder}/pair_topics",
            "payload BINARY, pair_topic STRING, job_id BIGINT",
            partition_by=["pair_topic", "job_id"],
        )
        rejection_log = AppendLog(
            spark, f"{folder}/refused_jobs", "job_id BIGINT, missing STRING"
        )
        batch_id = rejection_log.next_batch_id()
        rejection_log.append(invalid_jobs.select("job_id", "missing"), batch_id)
        self.refused = rejection_log.read([batch_id])
        if count := self.refused.count():
            log.warning(
                "refused %d jobs, see %s", count, rejection_log.folder(batch_id)
            )

    def _messages(self, match_results: DataFrame) -> DataFrame:
        results_with_topic = match_results.join(
            self.jobs.select("job_id", "pair_topic"), "job_id"
        )
        return pair_messages(results_with_topic, ["pair_topic", "job_id"])


def split_invalid_jobs(jobs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split jobs into valid and invalid, listing the null required parameters in ``missing``."""
    missing = concat_ws(
        ", ", *(when(col(name).isNull(), name) for name in REQUIRED_PARAMETERS)
    )
    return jobs.filter(missing == ""), jobs.withColumn("missing", missing).filter(
        missing != ""
    )


class PairTotals(LiveTable):
    """A live table of pair counts and balances per job and key, instead of one message per pair."""

    keys = "job_id BIGINT, pair_sum BIGINT, pair_key BIGINT"
    values = "pairs BIGINT, balance BIGINT, last_seq BIGINT"

    def __init__(self, spark: SparkSession, folder: str, jobs: DataFrame):
        super().__init__(spark, folder)
        self.jobs = jobs

    def prepare(self, stream: DataFrame) -> DataFrame:
        by_key = assign_to_jobs(stream, self.jobs).groupBy(*JOB_KEY_COLUMNS)
        return compute_pairs_and_balances(
            by_key.agg(*side_count_aggregates(), F.max("seq").alias("last_seq"))
        )
