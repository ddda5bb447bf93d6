from pathlib import Path

import pytest

from pairloom.cli import main
from pairloom.plans.catalog import QUERIES
from pairloom.sources.topics import FolderTopic
from tests.helpers import MicroBatchFeed, collect_payload_counts, make_raw_rows

EXPECTED_PAIRS = {b'{"low":3,"high":9}': 1}


@pytest.fixture
def raw_path(spark, folder):
    # One payload is deliberately malformed.
    MicroBatchFeed(spark, f"{folder}/topic=raw").add(
        make_raw_rows([b"3", b"9", b"junk"])
    )
    return f"{folder}/topic=raw"


def read_topic_payloads(spark, path):
    return collect_payload_counts(FolderTopic(path).read(spark))


def test_pair(spark, folder, raw_path):
    main(
        f"pair --pair-sum 12 --brokers {folder} --state {folder}/state --group-id g --raw-topic raw"
        " --pair-topic out --dead-letter-topic dlq --option maxFilesPerTrigger 1"
        " --until-idle".split()
    )
    assert read_topic_payloads(spark, f"{folder}/topic=out") == EXPECTED_PAIRS
    assert read_topic_payloads(spark, f"{folder}/topic=dlq") == {b"junk": 1}


def test_produce(spark, folder):
    main(
        f"produce --brokers {folder} --topic raw --state {folder}/state --seconds 10"
        " --lower-bound 5 --upper-bound 5 --corrupt-probability 0".split()
    )
    assert set(read_topic_payloads(spark, f"{folder}/topic=raw")) == {b"5"}


def test_replay(spark, folder, raw_path):
    output_args = f"--pairs {folder}/out --dead-letters {folder}/dlq"
    main(f"replay --pair-sum 12 --source {raw_path} {output_args}".split())
    assert read_topic_payloads(spark, f"{folder}/out") == EXPECTED_PAIRS


def test_day(spark, folder, raw_path):
    main(
        f"day 2025-03-09 --pair-sum 12 --source {raw_path} --folder {folder}/daily".split()
    )
    assert read_topic_payloads(spark, f"{folder}/daily/pairs") == EXPECTED_PAIRS


def test_query(spark, folder, awkward_dir):
    main(
        f"query message_ledger --data-dir {awkward_dir} --output {folder}/ledger".split()
    )
    assert spark.read.parquet(f"{folder}/ledger").count() == 4


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("pair_sum", ["", "--pair-sum 12.5"])
def test_rejects_missing_or_non_integer_pair_sum(pair_sum, capsys):
    with pytest.raises(SystemExit):
        main(f"replay {pair_sum} --source a --pairs b --dead-letters c".split())
    assert "--pair-sum" in capsys.readouterr().err.splitlines()[-1]
