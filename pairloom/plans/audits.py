"""Queries that audit the output of previous runs: saved balances and published pairs."""

from pyspark.sql import DataFrame, SparkSession

from pairloom.jobs.balances import BalanceTable
from pairloom.jobs.triage import audit_pair_topics
from pairloom.operators import pair_topics
from pairloom.operators.saved_state import validate_balances, split_invalid_balances
from pairloom.plans.shared_sql import SAVED_BALANCES_CTE, with_integer_fields
from pairloom.sources.folders import new_work_folder
from pairloom.sources.portions import split_by_hash
from pairloom.sources.tables import BALANCE_LOG, PAIR_MESSAGES, PAIRING_JOBS
from pairloom.streaming.many_jobs import PairManyJobs

MERGE_BATCHES = 3


def balance_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the balance log into a table in out-of-order batches and return the table."""
    table = BalanceTable(spark, new_work_folder(spark, "balance_table"))
    for changes in split_by_hash(
        BALANCE_LOG.read(spark, data_dir), MERGE_BATCHES, ["change_id"]
    ):
        table.merge(changes)
    return table.read()


BALANCE_TABLE_MERGE_SQL = f"""
WITH {SAVED_BALANCES_CTE}
SELECT job_id, pair_sum, pair_key, balance, change_id, saved_at FROM saved"""


def saved_state_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid saved balances that a job must not resume from, each with its ``fault``."""
    balance_log = BALANCE_LOG.read(spark, data_dir)
    jobs = PAIRING_JOBS.read(spark, data_dir)
    _, invalid_balances = split_invalid_balances(validate_balances(balance_log, jobs))
    return invalid_balances


SAVED_STATE_AUDIT_SQL = f"""
WITH {SAVED_BALANCES_CTE}
SELECT job_id, saved.pair_sum, pair_key, balance, CASE
    WHEN jobs.pair_sum IS NULL THEN 'no_job'
    WHEN bad_key THEN 'bad_key'
    WHEN bad_midpoint THEN 'bad_midpoint'
    WHEN saved.pair_sum <> jobs.pair_sum THEN 'stale_sum' END AS fault
FROM saved LEFT JOIN pairing_jobs jobs USING (job_id) WHERE fault IS NOT NULL"""


def migrate_balances_to_new_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate unmatched numbers to each job's current sum and return outcome counts per number."""
    balance_log = BALANCE_LOG.read(spark, data_dir)
    jobs = PAIRING_JOBS.read(spark, data_dir)
    return PairManyJobs(spark, new_work_folder(spark, "migration"), jobs).migrate(
        balance_log
    )


MIGRATE_BALANCES_TO_NEW_SUM_SQL = f"""
WITH {SAVED_BALANCES_CTE},
pooled AS MATERIALIZED (
    SELECT job_id, jobs.pair_sum, if(balance < 0, pair_key, saved.pair_sum - pair_key) AS num,
        sum(abs(balance))::BIGINT AS carried
    FROM saved JOIN pairing_jobs jobs USING (job_id)
    WHERE jobs.pair_sum IS NOT NULL AND NOT (bad_key OR bad_midpoint) GROUP BY ALL)
SELECT a.job_id, a.num, a.carried, if(a.num > a.pair_sum, a.carried, 0) AS dropped,
    if(a.num = b.num, a.carried // 2 * 2, least(a.carried, coalesce(b.carried, 0))) AS paired,
    a.carried - dropped - paired AS waiting
FROM pooled a LEFT JOIN pooled b ON b.job_id = a.job_id AND b.num = a.pair_sum::HUGEINT - a.num"""


def pair_topic_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine pair messages that are invalid for their job's sum; return counts per verdict."""
    messages = PAIR_MESSAGES.read(spark, data_dir)
    jobs = PAIRING_JOBS.read(spark, data_dir)
    return audit_pair_topics(messages, jobs, new_work_folder(spark, "pair_quarantine"))


_PAIR_RECORDS = with_integer_fields(
    "(SELECT DISTINCT * FROM pair_messages)", "try(decode(payload))", "low", "high"
)

PAIR_TOPIC_AUDIT_SQL = f"""
SELECT job_id, CASE
    WHEN NOT decoded THEN 'undecodable'
    WHEN low IS NULL OR high IS NULL THEN 'incomplete'
    WHEN pair_sum IS NULL THEN 'no_job'
    WHEN least(low, high) < 0 OR greatest(low, high) > pair_sum THEN 'out_of_range'
    WHEN low > high THEN 'swapped'
    WHEN pair_sum % 2 = 1 AND low = pair_sum // 2 AND high = low THEN 'odd_sum_defect'
    WHEN low::HUGEINT + high <> pair_sum THEN 'wrong_sum'
    ELSE 'ok' END AS verdict, count(*) AS messages, min(record_id) AS first_record_id
FROM ({_PAIR_RECORDS}) LEFT JOIN pairing_jobs USING (job_id) GROUP BY ALL"""


def reconcile_twin_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose counts differ between jobs with the same topic and sum."""
    messages = PAIR_MESSAGES.read(spark, data_dir)
    jobs = PAIRING_JOBS.read(spark, data_dir)
    return pair_topics.reconcile_equivalent_jobs(messages, jobs)


RECONCILE_TWIN_JOBS_SQL = f"""
WITH written AS (FROM ({_PAIR_RECORDS}) WHERE low IS NOT NULL AND high IS NOT NULL),
twins AS (
    SELECT job_id, min(job_id) OVER (PARTITION BY topic, pair_sum) AS baseline_job_id
    FROM pairing_jobs WHERE topic IS NOT NULL AND pair_sum IS NOT NULL)
SELECT twins.job_id, low, high, baseline_job_id,
    count(*) FILTER (written.job_id = baseline_job_id) AS baseline_pairs,
    count(*) FILTER (written.job_id = twins.job_id) AS job_pairs,
    job_pairs - baseline_pairs AS difference
FROM twins JOIN written ON written.job_id IN (twins.job_id, baseline_job_id)
GROUP BY twins.job_id, low, high, baseline_job_id HAVING difference <> 0"""
