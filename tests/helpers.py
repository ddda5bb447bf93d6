"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pairloom.sources.tables import NUMBER_EVENTS, RAW_MESSAGES

START = datetime(2025, 3, 9)
LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def at_minute(n):
    return START + timedelta(minutes=n)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_raw_rows(payloads, first_offset=0, **overrides):
    """Build raw message rows with the given payloads at consecutive offsets."""
    base_row = {"partition_id": 0, "appended_at": START, **overrides}
    return [
        {**base_row, "msg_offset": n, "payload": p}
        for n, p in enumerate(payloads, first_offset)
    ]


def make_raw_df(spark, payloads):
    return make_df(spark, RAW_MESSAGES.schema, make_raw_rows(payloads))


def make_jobs_df(spark, pair_sums):
    """Build a jobs DataFrame in which job n reads topic ``t<n>`` and targets ``pair_sums[n]``."""
    rows = [
        (n, f"t{n}", pair_sum, f"pairs-{n}") for n, pair_sum in enumerate(pair_sums)
    ]
    return make_df(
        spark, "job_id BIGINT, topic STRING, pair_sum BIGINT, pair_topic STRING", rows
    )


def make_events_and_jobs(spark, cases):
    """Build one topic and job per ``(pair_sum, numbers)``. ``seq`` is 1000 * job_id + position."""
    rows = [
        (1000 * job_id + position, f"t{job_id}", num, None, at_minute(position))
        for job_id, (_, numbers) in enumerate(cases)
        for position, num in enumerate(numbers)
    ]
    jobs_df = make_jobs_df(spark, [pair_sum for pair_sum, _ in cases])
    return make_df(spark, NUMBER_EVENTS.schema, rows), jobs_df


def mutate_payloads(rng, payloads, count):
    """Generate fuzzed copies of short payloads by inserting, replacing or deleting a few bytes."""
    fragments = [bytes([byte]) for byte in b'{}[]":,.-+eE019 \t\n\\u\x00\xff']
    fragments += [b"", b"null", b"\\u0030"]
    short_payloads = [payload for payload in payloads if payload and len(payload) < 60]
    mutated = []
    for payload in rng.choices(short_payloads, k=count):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(payload))
            payload = (
                payload[:pos]
                + rng.choice(fragments)
                + payload[pos + rng.randint(0, 1) :]
            )
        mutated.append(payload)
    return mutated


def to_multiset(result):
    """Convert a DataFrame or Arrow table to a multiset of row tuples, rounding doubles."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (column.to_pylist() for column in table.columns)
    return Counter(tuple(map(_normalize_value, row)) for row in zip(*columns))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return float(f"{round(value, 9):.9g}") if isinstance(value, float) else value


def assert_rows(actual, expected):
    assert to_multiset(actual) == Counter(expected)


def collect_payload_counts(messages_df):
    return Counter(messages_df.select("payload").toArrow()["payload"].to_pylist())


def run_sql(data_dir, sql):
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def prefetch_test_results(request, run_case):
    """Implement a fixture that calls ``run_case`` with the parameters of each test that uses it.

    Small Spark jobs leave most cores idle, so the calls run in a thread pool. Yields a mapping
    from test name to future.
    """
    pool = ThreadPoolExecutor(max_workers=8)
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    yield {
        item.name: pool.submit(run_case, **item.callspec.params) for item in test_items
    }
    pool.shutdown(cancel_futures=True)


class MicroBatchFeed:
    """A file-based streaming source for tests. Each added file becomes one micro-batch."""

    def __init__(self, spark, path, schema=RAW_MESSAGES.schema):
        self.spark = spark
        self.path = Path(path)
        self.schema = schema
        self.path.mkdir(parents=True)
        self.files = 0

    def add(self, rows):
        pq.write_table(
            make_arrow_table(self.schema, rows), self.path / f"{self.files:04}.parquet"
        )
        self.files += 1
        return self.stream()

    def stream(self):
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", 1
        )
        return reader.parquet(str(self.path))
