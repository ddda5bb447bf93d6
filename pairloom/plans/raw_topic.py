"""Queries that run the validate-and-pair job over the raw topic, in each of its modes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pairloom.functions.pairing import waiting_number
from pairloom.jobs.daily import DailyPairing
from pairloom.jobs.outputs import Outputs
from pairloom.jobs.recovery import recover_groups, recovery_report
from pairloom.jobs.replay import replay
from pairloom.jobs.retention import RetainedTopic
from pairloom.jobs.retraction import retract_runs
from pairloom.operators import backlog, matching
from pairloom.operators.ingest import (
    POSITION_COLUMNS,
    decode_events,
    count_and_decode_payloads,
)
from pairloom.operators.matching import (
    PAIR_SCHEMA,
    count_pair_messages,
    parse_pair_payload,
)
from pairloom.operators.producers import audit_runs
from pairloom.operators.totals import union_and_sum, union_by_name
from pairloom.plans.producers import PRODUCER_RUN_AUDIT_SQL
from pairloom.plans.shared_sql import (
    DELIVERIES_CTE,
    RECORDS_CTE,
    PAIR_SUM,
    keyed_events_sql,
    pair_totals_sql,
)
from pairloom.settings import BATCH_LIMIT_OPTIONS, DEFAULT_PAIR_SUM
from pairloom.sources.folders import new_work_folder
from pairloom.sources.portions import split_by_hash
from pairloom.sources.tables import OFFSET_COMMITS, PRODUCER_RUNS, RAW_MESSAGES
from pairloom.sources.topics import FolderTopic
from pairloom.streaming.deduplicated import DeduplicatedPairing
from pairloom.streaming.stateful_match import match_pair_stream
from pairloom.streaming.validate_and_pair import ValidateAndPair, start_pairing

RESTART_PORTIONS = 3
RETENTION_HOURS = 144
FAULTY_VERDICTS = ("out_of_bounds", "excess_junk")


def match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per matched pair in the raw topic, without writing any output."""
    number_counts = count_and_decode_payloads(RAW_MESSAGES.read(spark, data_dir))
    return matching.match_pairs(number_counts, DEFAULT_PAIR_SUM, "copies")


PAIRS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT pair_key AS low, pair_sum - pair_key AS high
FROM (SELECT *, unnest(range(pairs)) FROM ({pair_totals_sql("taken")}))"""


def stream_match_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of ``match_pairs``, keeping balances in Spark's state store."""
    work_dir = new_work_folder(spark, "matched_stream")
    events = decode_events(RAW_MESSAGES.stream_in_portions(spark, data_dir))
    pairs = match_pair_stream(events, DEFAULT_PAIR_SUM)
    writer = pairs.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
    writer.trigger(availableNow=True).start(
        f"{work_dir}/pairs", "parquet"
    ).awaitTermination()
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{work_dir}/pairs")


def validate_and_pair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the raw topic in one batch run; return the published pairs."""
    outputs = Outputs.in_folder(new_work_folder(spark, "replay"))
    replay(spark, DEFAULT_PAIR_SUM, FolderTopic(RAW_MESSAGES.path(data_dir)), outputs)
    return outputs.pairs.published(spark).select(*parse_pair_payload())


def validate_and_pair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the raw topic; return the published pairs and dead letters."""
    work_dir = new_work_folder(spark, "live")
    source = FolderTopic(RAW_MESSAGES.path(data_dir), BATCH_LIMIT_OPTIONS)
    outputs = Outputs.in_folder(work_dir)
    start_pairing(
        spark, DEFAULT_PAIR_SUM, source, "pairing", outputs, work_dir, availableNow=True
    ).awaitTermination()
    pairs = outputs.pairs.published(spark)
    dead_letters = outputs.dead_letters.published(spark)
    return union_by_name(
        pairs.selectExpr("'pairs' AS sink", "string(payload) AS pair_json"),
        dead_letters.selectExpr(
            "'dead_letters' AS sink", "hex(payload) AS payload_hex"
        ),
    )


VALIDATE_AND_PAIR_STREAM_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT 'pairs' AS sink, to_json(struct_pack(low, high))::VARCHAR AS pair_json, NULL AS payload_hex
FROM ({PAIRS_SQL})
UNION ALL
SELECT 'dead_letters', NULL, hex(payload) FROM decoded WHERE num IS NULL"""


def validate_and_pair_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw topic in batches, restarting the job for each; return the final totals."""
    work_dir = new_work_folder(spark, "restart")
    input_topic = FolderTopic(f"{work_dir}/inbox")
    messages = RAW_MESSAGES.read(spark, data_dir).select(*POSITION_COLUMNS, "payload")
    for batch_id, batch in enumerate(
        split_by_hash(messages, RESTART_PORTIONS, POSITION_COLUMNS)
    ):
        input_topic.publish(batch.select("payload"), str(batch_id))
        job = ValidateAndPair(spark, work_dir, DEFAULT_PAIR_SUM)
        job.catch_up(input_topic.subscribe(spark, "pairing"))
    pairs = count_pair_messages(job.outputs.pairs.published(spark))
    dead_letters = job.outputs.dead_letters.published(spark)
    return union_and_sum(
        ["kind", "num"],
        pairs.selectExpr("'pair' AS kind", "low AS num", "pairs AS total"),
        job.matcher.waiting_numbers().selectExpr(
            "'waiting' AS kind", "num", "waiting AS total"
        ),
        dead_letters.selectExpr("'dead_letter' AS kind", "1 AS total"),
    )


VALIDATE_AND_PAIR_RESTART_SQL = f"""
WITH {DELIVERIES_CTE}, keys AS ({pair_totals_sql("taken")})
SELECT 'pair' AS kind, pair_key AS num, pairs AS total FROM keys WHERE pairs > 0
UNION ALL
SELECT 'waiting', if(balance < 0, pair_key, pair_sum - pair_key), abs(balance)
FROM keys WHERE balance <> 0
UNION ALL
SELECT 'dead_letter', NULL, count(*) FROM decoded WHERE num IS NULL HAVING count(*) > 0"""


def stream_pair_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job with message deduplication; return totals per pair key."""
    work_dir = new_work_folder(spark, "deduplicated")
    job = DeduplicatedPairing(spark, work_dir, DEFAULT_PAIR_SUM)
    return job.catch_up(RAW_MESSAGES.stream_in_portions(spark, data_dir)).report()


STREAM_PAIR_DEDUPLICATED_SQL = f"""
WITH {DELIVERIES_CTE},
once AS (
    SELECT DISTINCT ON (run_id, msg_key, payload) * FROM taken
    WHERE run_id IS NOT NULL AND msg_key IS NOT NULL
    UNION ALL
    SELECT DISTINCT * FROM taken WHERE run_id IS NULL OR msg_key IS NULL),
delivered AS (SELECT pair_key, count(*) AS deliveries FROM taken GROUP BY ALL)
SELECT pair_key, events AS messages, deliveries - events AS copies_dropped, pairs, balance
FROM ({pair_totals_sql("once")}) JOIN delivered USING (pair_key)"""


def daily_pair_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily job over the raw topic; return totals per day and pair key."""
    job = DailyPairing(spark, new_work_folder(spark, "daily"), DEFAULT_PAIR_SUM)
    job.catch_up(RAW_MESSAGES.read(spark, data_dir))
    return job.report()


def _daily_totals_sql(taken: str) -> str:
    """Build SQL for ``arrivals``, ``pairs`` and ``balance`` per day and pair key.

    ``taken`` names the keyed events relation. The enclosing query must define a ``days`` CTE.
    """
    return f"""
    SELECT day, pair_key, coalesce(balance, 0) AS balance,
        coalesce(events, 0) - coalesce(lag(events) OVER key_days, 0) AS arrivals,
        coalesce(pairs, 0) - coalesce(lag(pairs) OVER key_days, 0) AS pairs
    FROM (SELECT day, unnest(range({PAIR_SUM // 2 + 1})) AS pair_key FROM days)
    LEFT JOIN ({pair_totals_sql(f"days JOIN {taken} ON appended_at::DATE <= day", "day")})
        USING (day, pair_key)
    WINDOW key_days AS (PARTITION BY pair_key ORDER BY day)"""


_DAYS = f"""{DELIVERIES_CTE},
days AS (SELECT DISTINCT appended_at::DATE AS day FROM raw_messages),
daily AS ({_daily_totals_sql("taken")})"""

DAILY_PAIR_INCREMENTS_SQL = f"""
WITH {_DAYS}
SELECT day AS run_day, pair_key, arrivals, pairs, balance FROM daily"""


def retract_faulty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, then retract producer runs that fail the audit; return the corrections."""
    messages = RAW_MESSAGES.read(spark, data_dir)
    job = DailyPairing(spark, new_work_folder(spark, "retracted"), DEFAULT_PAIR_SUM)
    job.catch_up(messages)
    audited_runs = audit_runs(messages, PRODUCER_RUNS.read(spark, data_dir))
    return retract_runs(
        job, messages, audited_runs.filter(col("verdict").isin(*FAULTY_VERDICTS))
    )


RETRACT_FAULTY_RUNS_SQL = f"""
WITH {_DAYS},
faulty AS (SELECT run_id FROM ({PRODUCER_RUN_AUDIT_SQL}) WHERE verdict IN {FAULTY_VERDICTS}),
sound AS (FROM taken ANTI JOIN faulty USING (run_id)),
corrected AS ({_daily_totals_sql("sound")})
SELECT day AS run_day, pair_key, daily.arrivals - corrected.arrivals AS withdrawn,
    daily.pairs AS old_pairs, corrected.pairs AS new_pairs, new_pairs - old_pairs AS correction,
    corrected.balance AS new_balance
FROM daily JOIN corrected USING (day, pair_key)"""


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw topic and apply six-day retention.

    Return counts of retained records, deleted records and unmatched numbers carried forward.
    """
    archive = RetainedTopic(spark, new_work_folder(spark, "retained"), DEFAULT_PAIR_SUM)
    archive.add(RAW_MESSAGES.read(spark, data_dir))
    archive.trim(OFFSET_COMMITS.read(spark, data_dir), timedelta(hours=RETENTION_HOURS))
    balance = col("balance")
    totals = {
        "kept": archive.read("records").groupBy("partition_id").count(),
        "deleted": archive.read("deleted").select("partition_id", "records"),
        "carried": archive.read("carried").select(
            waiting_number(balance), F.abs(balance)
        ),
    }
    labelled_totals = (df.select(lit(kind), "*") for kind, df in totals.items())
    return union_by_name(*(df.toDF("kind", "item", "total") for df in labelled_totals))


ARCHIVE_RETENTION_SQL = f"""
WITH {RECORDS_CTE},
positions AS (
    SELECT partition_id, arg_max_null(next_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY group_id, partition_id),
starts AS (
    SELECT partition_id, min(msg_offset) AS first_needed
    FROM records LEFT JOIN positions USING (partition_id)
    WHERE msg_offset >= next_offset
        OR appended_at >= (SELECT max(appended_at) FROM records) - INTERVAL {RETENTION_HOURS} HOUR
    GROUP BY ALL),
judged AS (
    SELECT *, if(msg_offset >= first_needed, 'kept', 'deleted') AS kind
    FROM records LEFT JOIN starts USING (partition_id)),
gone AS ({keyed_events_sql("(FROM judged WHERE kind = 'deleted')")})
SELECT kind, partition_id AS item, count(*) AS total FROM judged GROUP BY ALL
UNION ALL
SELECT 'carried', if(balance < 0, pair_key, pair_sum - pair_key), abs(balance)
FROM ({pair_totals_sql("gone")}) WHERE balance <> 0"""


def message_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's raw messages as dead-lettered, out of range, paired or unmatched."""
    return backlog.message_ledger(RAW_MESSAGES.read(spark, data_dir), DEFAULT_PAIR_SUM)


MESSAGE_LEDGER_SQL = f"""
WITH {_DAYS},
received AS (
    SELECT appended_at::DATE AS day, count(*) AS messages, count(*) - count(num) AS dead_letters,
        count(*) FILTER (num < 0) AS below_range, count(*) FILTER (num > {PAIR_SUM}) AS above_range
    FROM decoded GROUP BY ALL),
matched AS (
    SELECT day, sum(pairs)::BIGINT AS pairs, sum(abs(balance))::BIGINT AS waiting_after
    FROM daily GROUP BY ALL)
SELECT day AS ledger_day, messages, dead_letters, below_range, above_range, pairs,
    lag(waiting_after, 1, 0) OVER (ORDER BY day) AS waiting_before, waiting_after
FROM received JOIN matched USING (day)"""


def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover every consumer group from its positions; return the pairs it had and it owed."""
    messages = RAW_MESSAGES.read(spark, data_dir)
    commits = OFFSET_COMMITS.read(spark, data_dir)
    work_dir = new_work_folder(spark, "recovery")
    recovery = recover_groups(messages, commits, DEFAULT_PAIR_SUM, work_dir)
    return recovery_report(recovery, commits, DEFAULT_PAIR_SUM)


RESUME_FROM_COMMITTED_OFFSETS_SQL = f"""
WITH {RECORDS_CTE}, taken AS MATERIALIZED ({keyed_events_sql("records")}),
positions AS (
    SELECT group_id, partition_id, arg_max_null(next_offset, commit_id) AS next_offset
    FROM offset_commits GROUP BY ALL),
consumed AS (FROM taken JOIN positions USING (partition_id) WHERE msg_offset < next_offset),
listed AS (
    SELECT group_id, unnest(range({PAIR_SUM // 2 + 1})) AS pair_key
    FROM (SELECT DISTINCT group_id FROM offset_commits))
SELECT group_id, pair_key AS low, coalesce(earlier.pairs, 0) AS pairs_before,
    coalesce(whole.pairs, 0) - pairs_before AS pairs_owed
FROM listed
LEFT JOIN ({pair_totals_sql("consumed", "group_id")}) earlier USING (group_id, pair_key)
LEFT JOIN ({pair_totals_sql("taken")}) whole USING (pair_key)"""
