"""Validate numeric messages and match them one-to-one into pairs with a target sum, using Spark."""

from pairloom.jobs.outputs import Outputs
from pairloom.jobs.replay import replay
from pairloom.operators.generation import generate_messages, inject_corruption
from pairloom.operators.ingest import decode_events, split_dead_letters
from pairloom.operators.matching import match_pairs, take_events
from pairloom.operators.records import decode_records, encode_records, split_records
from pairloom.sources.topics import FolderBroker, FolderTopic, KafkaBroker, open_broker
from pairloom.streaming.stateful_match import match_pair_stream
from pairloom.streaming.validate_and_pair import start_on_broker, start_pairing

__all__ = [
    "FolderBroker",
    "FolderTopic",
    "KafkaBroker",
    "Outputs",
    "decode_events",
    "decode_records",
    "encode_records",
    "generate_messages",
    "inject_corruption",
    "match_pair_stream",
    "match_pairs",
    "open_broker",
    "replay",
    "split_dead_letters",
    "split_records",
    "start_on_broker",
    "start_pairing",
    "take_events",
]
