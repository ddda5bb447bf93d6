"""Queries that analyse actual and what-if pairing results for the configured jobs."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.models import forecast
from pairloom.operators import (
    backlog,
    lineage,
    matching,
    near_sum,
    sketches,
    sum_choice,
    what_if,
)
from pairloom.plans.shared_sql import JOB_EVENTS_CTE, PAIRING_STATE_CTE, pair_totals_sql
from pairloom.settings import DEFAULT_PAIR_SUM, DEFAULT_SEED
from pairloom.sources.tables import NUMBER_EVENTS, PAIRING_JOBS, RAW_MESSAGES

PREVIEW_FRACTION = 0.1


def _read_events_and_jobs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return NUMBER_EVENTS.read(spark, data_dir), PAIRING_JOBS.read(spark, data_dir)


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, pair count and final balance per job and pair key."""
    return matching.pair_counts(*_read_events_and_jobs(spark, data_dir))


PAIR_COUNTS_SQL = f"""
WITH {JOB_EVENTS_CTE}
SELECT job_id, pair_key AS low, pair_sum - pair_key AS high, events AS event_count, pairs, balance
FROM ({pair_totals_sql("taken", "job_id")})"""


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matcher's balance after each event and flag events that complete a pair."""
    return lineage.running_balance(*_read_events_and_jobs(spark, data_dir))


RUNNING_BALANCE_SQL = f"""
WITH {PAIRING_STATE_CTE}
SELECT job_id, seq, pair_key, balance,
    abs(balance) < abs(lag(balance, 1, 0) OVER (PARTITION BY job_id, pair_key ORDER BY seq))
        AS completes_pair
FROM traced"""


def pair_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair with the sequence numbers of its first and second events."""
    return lineage.link_pair_events(*_read_events_and_jobs(spark, data_dir)).drop(
        "first_at", "second_at"
    )


PAIR_LINEAGE_SQL = f"""
WITH {PAIRING_STATE_CTE}
SELECT job_id, first_seq, second_seq, pair_key AS low, pair_sum - pair_key AS high FROM linked"""


def waiting_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unmatched event with its required complement, queue position and age."""
    return lineage.waiting_events(*_read_events_and_jobs(spark, data_dir))


WAITING_EVENTS_SQL = f"""
WITH {PAIRING_STATE_CTE}, used AS (SELECT job_id, unnest([first_seq, second_seq]) AS seq FROM linked)
SELECT job_id, seq, num, pair_sum - num AS needs,
    row_number() OVER (PARTITION BY job_id, num ORDER BY seq) AS queue_position,
    (SELECT epoch_us(max(arrived_at)) FROM number_events) - epoch_us(arrived_at) AS age_micros
FROM taken ANTI JOIN used USING (job_id, seq)"""


def pair_wait_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-to-match statistics per job and day."""
    return lineage.compute_wait_statistics(
        lineage.link_pair_events(*_read_events_and_jobs(spark, data_dir))
    )


PAIR_WAIT_STATS_SQL = f"""
WITH {PAIRING_STATE_CTE},
days AS (
    SELECT job_id, second_at::DATE AS pair_day,
        list_sort(list(epoch_us(second_at) - epoch_us(first_at))) AS waits
    FROM linked GROUP BY ALL)
SELECT job_id, pair_day, len(waits) AS pairs, list_avg(waits) AS mean_micros,
    waits[(pairs + 1) // 2] AS median_micros, waits[(95 * pairs + 99) // 100] AS p95_micros,
    waits[-1] AS max_micros
FROM days"""


def hourly_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals, completed pairs and unmatched events per job and hour."""
    return backlog.hourly_backlog(*_read_events_and_jobs(spark, data_dir))


HOURLY_BACKLOG_SQL = f"""
WITH {JOB_EVENTS_CTE},
hours AS (SELECT DISTINCT job_id, date_trunc('hour', arrived_at) AS hour_start FROM taken),
arrived AS (FROM hours JOIN taken USING (job_id) WHERE arrived_at < hour_start + INTERVAL 1 HOUR),
so_far AS (
    SELECT job_id, hour_start, sum(events)::BIGINT AS events, sum(pairs)::BIGINT AS formed,
        sum(abs(balance))::BIGINT AS waiting, count(*) FILTER (balance <> 0) AS waiting_keys
    FROM ({pair_totals_sql("arrived", "job_id", "hour_start")}) GROUP BY ALL)
SELECT job_id, hour_start, events - lag(events, 1, 0) OVER job_hours AS arrivals,
    formed - lag(formed, 1, 0) OVER job_hours AS pairs, waiting, waiting_keys
FROM so_far WINDOW job_hours AS (PARTITION BY job_id ORDER BY hour_start)"""


def backlog_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair key's backlog episodes with their event counts and peak backlog."""
    return backlog.backlog_spells(*_read_events_and_jobs(spark, data_dir))


BACKLOG_SPELLS_SQL = f"""
WITH {PAIRING_STATE_CTE},
numbered AS (
    SELECT *, sum(if(balance = 0, 1, 0)) OVER (
        PARTITION BY job_id, pair_key ORDER BY seq DESC) AS spell
    FROM traced)
SELECT job_id, pair_key, min(seq) AS start_seq, max(seq) FILTER (balance = 0) AS end_seq,
    arg_min(num, seq) AS waiting_num, count(*) AS event_count, max(abs(balance)) AS peak
FROM numbered GROUP BY job_id, pair_key, spell"""


def pair_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pair key skew and peak state size per job."""
    return backlog.pair_key_skew(*_read_events_and_jobs(spark, data_dir))


PAIR_KEY_SKEW_SQL = f"""
WITH {PAIRING_STATE_CTE},
sizes AS (
    SELECT job_id, pair_key, count(*) AS size, sum(count(*)) OVER (PARTITION BY job_id) AS events,
        row_number() OVER by_size AS place, sum(count(*)) OVER by_size AS held
    FROM taken GROUP BY job_id, pair_key
    WINDOW by_size AS (PARTITION BY job_id ORDER BY count(*) DESC, pair_key)),
steps AS (
    SELECT job_id, seq, sign(abs(balance))
        - sign(abs(lag(balance, 1, 0) OVER (PARTITION BY job_id, pair_key ORDER BY seq))) AS step
    FROM traced),
peaks AS (
    SELECT job_id, max(open_keys)::BIGINT AS peak_open_keys
    FROM (SELECT job_id, sum(step) OVER (PARTITION BY job_id ORDER BY seq) AS open_keys FROM steps)
    GROUP BY ALL)
SELECT job_id, sum(size)::BIGINT AS event_count, count(*) AS key_count,
    arg_min(pair_key, place) AS top_key, max(size) / sum(size) AS top_share,
    min(place) FILTER (2 * held >= events) AS keys_for_half, peak_open_keys
FROM sizes JOIN peaks USING (job_id) GROUP BY ALL"""


def pair_sum_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every configured pair sum on each topic and flag the one with the most pairs."""
    events, jobs = _read_events_and_jobs(spark, data_dir)
    return sum_choice.pair_sum_sweep(events, sum_choice.get_candidate_sums(jobs))


PAIR_SUM_SWEEP_SQL = f"""
WITH sums AS (SELECT DISTINCT pair_sum FROM pairing_jobs WHERE pair_sum >= 0),
taken AS MATERIALIZED (
    SELECT *, least(num, pair_sum - num) AS pair_key
    FROM number_events JOIN sums ON num BETWEEN 0 AND pair_sum),
tried AS (
    SELECT topic, count(num) AS numbers, unnest((SELECT list(pair_sum) FROM sums)) AS pair_sum
    FROM number_events GROUP BY topic),
yields AS (
    SELECT topic, pair_sum, numbers, coalesce(sum(events), 0)::BIGINT AS in_range,
        coalesce(sum(pairs), 0)::BIGINT AS pairs
    FROM tried LEFT JOIN ({pair_totals_sql("taken", "topic")}) USING (topic, pair_sum) GROUP BY ALL)
SELECT topic, pair_sum, in_range, numbers - in_range AS dropped, pairs,
    in_range - 2 * pairs AS waiting,
    row_number() OVER (PARTITION BY topic ORDER BY pairs DESC, pair_sum) = 1 AS is_best
FROM yields"""


def greedy_sum_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each topic greedily, using the configured sum that yields the most pairs each round."""
    events, jobs = _read_events_and_jobs(spark, data_dir)
    return sum_choice.pair_greedily(events, sum_choice.get_candidate_sums(jobs))


def max_pairs_near_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum pair count per job, allowing a tolerance of one on the pair sum."""
    return near_sum.max_pairs_near_sum(*_read_events_and_jobs(spark, data_dir))


def odd_sum_legacy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correct pairing with the legacy matcher, which mishandles an odd sum's middle key."""
    return what_if.compare_legacy_odd_sum_rule(*_read_events_and_jobs(spark, data_dir))


ODD_SUM_LEGACY_IMPACT_SQL = f"""
WITH {JOB_EVENTS_CTE},
middle AS (
    SELECT job_id, count(*) AS events, count(*) FILTER (num = pair_key) AS lows,
        list_reduce(
            list(num - pair_key ORDER BY seq),
            lambda counter, high: if(high = 0 AND counter >= 1, counter - 1, counter + 1),
            0::BIGINT) AS counter
    FROM taken WHERE pair_key = pair_sum // 2 GROUP BY job_id)
SELECT job_id, coalesce(events, 0) AS middle_events,
    coalesce((events - counter) // 2, 0) AS legacy_pairs, coalesce(counter, 0) AS legacy_balance,
    coalesce(least(lows, events - lows), 0) AS correct_pairs
FROM pairing_jobs LEFT JOIN middle USING (job_id) WHERE pair_sum % 2 = 1"""


def approx_state_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's distinct pair key count, per day and overall."""
    return sketches.estimate_distinct_state_keys(
        *_read_events_and_jobs(spark, data_dir)
    )


def sampled_pair_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pair yield of a full replay from a 10% random sample of the raw topic."""
    messages = RAW_MESSAGES.read(spark, data_dir)
    return what_if.sampled_pair_yield(
        messages, DEFAULT_PAIR_SUM, PREVIEW_FRACTION, DEFAULT_SEED
    )


def forecast_hourly_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each job's hourly pair forecast on the last day, training on the preceding days."""
    return forecast.backtest_last_day(*_read_events_and_jobs(spark, data_dir))
