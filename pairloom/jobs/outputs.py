"""Output topics of the validate-and-pair job."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from pairloom.operators.fanout import expand_counts
from pairloom.operators.matching import pair_messages
from pairloom.session import run_concurrently
from pairloom.sources.topics import FolderTopic, Topic


@dataclass(frozen=True)
class Outputs:
    """A topic for matched pairs and a dead-letter topic for payloads that failed to decode."""

    pairs: Topic
    dead_letters: Topic

    def __post_init__(self):
        if self.pairs == self.dead_letters:
            raise ValueError("pairs and dead letters need separate outputs")

    @classmethod
    def in_folder(cls, folder: str) -> Self:
        return cls(
            FolderTopic(f"{folder}/pairs"), FolderTopic(f"{folder}/dead_letters")
        )

    def publish(
        self,
        match_results: DataFrame,
        rejected: DataFrame,
        batch_label: str,
        pair_count: int | None = None,
        dead_letter_count: int | None = None,
    ) -> None:
        """Publish a keyless message for each matched pair and each copy of a rejected payload.

        Pass an approximate ``pair_count`` and ``dead_letter_count`` to avoid computing them first.
        """
        run_concurrently(
            match_results.sparkSession,
            lambda: self.pairs.publish(
                pair_messages(match_results, total=pair_count), batch_label
            ),
            lambda: self.dead_letters.publish(
                expand_counts(rejected, "copies", dead_letter_count), batch_label
            ),
        )
