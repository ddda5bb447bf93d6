"""Command-line interface: ``python -m pairloom <command> --help``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from pairloom.jobs.daily import DailyPairing
from pairloom.jobs.outputs import Outputs
from pairloom.jobs.replay import replay
from pairloom.plans.catalog import QUERIES
from pairloom.settings import DEFAULT_SEED, PRODUCER_DEFAULTS
from pairloom.sources.folders import write_new
from pairloom.sources.tables import RAW_MESSAGES
from pairloom.sources.topics import FolderTopic, open_broker
from pairloom.streaming.producer import Publisher, generate_message_stream
from pairloom.streaming.validate_and_pair import start_on_broker


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(
        SparkSession.builder.appName(f"pairloom {args.command}").getOrCreate(), args
    )


def _run_pair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the live job between three topics."""
    query = start_on_broker(
        spark,
        brokers=args.brokers,
        group_id=args.group_id,
        raw_topic=args.raw_topic,
        pair_topic=args.pair_topic,
        dead_letter_topic=args.dead_letter_topic,
        pair_sum=args.pair_sum,
        state_root=args.state,
        broker_options=dict(args.option),
        **({"availableNow": True} if args.until_idle else {}),
    )
    _await_and_stop(query, args.seconds)


def _run_produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Feed a topic with random numbers and some junk."""
    stream = generate_message_stream(
        spark, args.seed, **{n: getattr(args, n) for n in PRODUCER_DEFAULTS}
    )
    topic = open_broker(args.brokers, **dict(args.option)).topic(args.topic)
    _await_and_stop(Publisher(spark, args.state, topic).start(stream), args.seconds)


def _run_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess a stored topic in one batch run."""
    outputs = Outputs(FolderTopic(args.pairs), FolderTopic(args.dead_letters))
    replay(spark, args.pair_sum, FolderTopic(args.source), outputs)


def _run_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process one day of a stored topic."""
    messages = spark.read.schema(RAW_MESSAGES.schema).parquet(args.source)
    DailyPairing(spark, args.folder, args.pair_sum).run_day(messages, args.day)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_new(result, args.output)
    else:
        result.show()


def _await_and_stop(query: StreamingQuery, timeout_seconds: int | None) -> None:
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()


def _build_parser() -> argparse.ArgumentParser:
    pair_sum_parent = argparse.ArgumentParser(add_help=False)
    pair_sum_parent.add_argument(
        "--pair-sum", type=int, required=True, help="what each pair adds up to"
    )

    streaming_parent = argparse.ArgumentParser(add_help=False)
    streaming_parent.add_argument(
        "--brokers", required=True, help="Kafka's host:port list, or a folder"
    )
    streaming_parent.add_argument(
        "--state", required=True, help="a shared folder for progress and state"
    )
    streaming_parent.add_argument("--seconds", type=int, help="stop after this long")
    streaming_parent.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's Kafka or file connector",
    )

    parser = argparse.ArgumentParser(prog="pairloom")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    pair_parser = add_command("pair", _run_pair, pair_sum_parent, streaming_parent)
    for flag in ("--group-id", "--raw-topic", "--pair-topic", "--dead-letter-topic"):
        pair_parser.add_argument(flag, required=True)
    pair_parser.add_argument(
        "--until-idle", action="store_true", help="stop at the end of the topic"
    )

    produce_parser = add_command("produce", _run_produce, streaming_parent)
    produce_parser.add_argument("--topic", required=True)
    for name, default in {**PRODUCER_DEFAULTS, "seed": DEFAULT_SEED}.items():
        flag = f"--{name.replace('_', '-')}"
        produce_parser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )

    replay_parser = add_command("replay", _run_replay, pair_sum_parent)
    for flag in ("--source", "--pairs", "--dead-letters"):
        replay_parser.add_argument(flag, required=True, metavar="PATH")

    day_parser = add_command("day", _run_day, pair_sum_parent)
    day_parser.add_argument("day", type=date.fromisoformat, help="such as 2025-03-04")
    day_parser.add_argument(
        "--source", required=True, help="raw messages, best from a topic archive"
    )
    day_parser.add_argument(
        "--folder", required=True, help="where outputs and balances are kept"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; otherwise its top is shown"
    )
    return parser
