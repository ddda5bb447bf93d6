"""Look up a folder's latest ``batch=<n>`` entries at a cost independent of the batch count."""

import json
from collections.abc import Iterator
from contextlib import AbstractContextManager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from pairloom.sources.folders import (
    child_names,
    exists,
    read_text,
    staged_folder,
    write_hint_file,
)

REMEMBERED_BATCHES = 64


class BatchIndex:
    """An index of recent batch IDs, stored in a small file alongside the batches.

    IDs are registered before the write, so the index may include an uncommitted batch but never
    misses a recent one. It is only a hint: if it is missing or corrupt, lookups fall back to
    listing the folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._hint = f"{folder}/_recent.json"

    def entry(self, batch_id: int) -> str:
        return f"{self.folder}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return exists(self.spark, self.entry(batch_id))

    def announce(self, batch_id: int) -> None:
        recent_ids = sorted({*(self._recent() or self.listed()), batch_id})[
            -REMEMBERED_BATCHES:
        ]
        write_hint_file(self.spark, self._hint, json.dumps(recent_ids))

    def next_id(self) -> int:
        last_id = self.last()
        return 0 if last_id is None else last_id + 1

    def next_entry(self) -> AbstractContextManager[str]:
        """Return a context manager that stages the next batch and commits it atomically."""
        batch_id = self.next_id()
        self.announce(batch_id)
        return staged_folder(self.spark, self.entry(batch_id))

    def latest_first(self, before: int | None = None) -> Iterator[int]:
        """Yield stored batch IDs, newest first, optionally only those less than ``before``.

        The folder is listed only when iteration goes past the indexed batches.
        """
        recent_ids = self._recent()
        for batch_id in reversed(recent_ids):
            if (before is None or batch_id < before) and self.has(batch_id):
                yield batch_id
        if len(recent_ids) in (0, REMEMBERED_BATCHES):
            yield from (n for n in reversed(self.listed(before)) if n not in recent_ids)

    def last(self, before: int | None = None) -> int | None:
        return next(self.latest_first(before), None)

    def listed(self, before: int | None = None) -> list[int]:
        """List stored batch IDs in ascending order, optionally only those less than ``before``."""
        names = child_names(self.spark, self.folder, "batch=")
        batch_ids = (int(name.removeprefix("batch=")) for name in names)
        return sorted(n for n in batch_ids if before is None or n < before)

    def _recent(self) -> list[int]:
        if not exists(self.spark, self._hint):
            return []
        try:
            return json.loads(read_text(self.spark, self._hint))
        except (ValueError, Py4JJavaError):
            return []
