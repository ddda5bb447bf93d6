"""Executor-side FIFO matching for :mod:`pairloom.operators.expiry`."""

import sys
from collections import deque
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEY_COLUMNS = ("job_id", "pair_sum", "pair_key")
_WAITING, _EXPIRED = -1, -2


def follow_keys(
    batches: Iterator[pa.RecordBatch], patience: int
) -> Iterator[pa.RecordBatch]:
    """Add ``partner_seq`` and ``outcome`` to events that are sorted by key and ``seq``.

    ``patience`` is the TTL of an unmatched event. The last key of a batch may continue in the next,
    so its waiting events are buffered and reprocessed. Reading at least as many new events as were
    carried over keeps the total work linear.
    """
    buffered, carryover_count = [], 0
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) > 2 * carryover_count:
            events = pa.Table.from_batches(buffered)
            outcomes, carryover_mask = _compute_event_outcomes(events, patience)
            yield from outcomes.filter(~carryover_mask).to_batches()
            buffered = events.filter(carryover_mask).to_batches()
            carryover_count = carryover_mask.sum()
    if sum(map(len, buffered)):
        yield from _compute_event_outcomes(pa.Table.from_batches(buffered), patience)[
            0
        ].to_batches()


def _compute_event_outcomes(
    events: pa.Table, patience: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the events with their outcomes, and a mask of the last key's waiting events."""
    key_changed = np.any(
        [np.diff(events[name].to_numpy()) for name in _KEY_COLUMNS], axis=0
    )
    boundaries = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(events)]
    numbers, sums, arrivals = (
        events[n].to_numpy().tolist() for n in ("num", "pair_sum", "at")
    )
    partners = [_WAITING] * len(events)
    for start, end in pairwise(boundaries):
        queue, expiry_heap = deque(), []
        for row in range(start, end):
            while expiry_heap and expiry_heap[0][0] < arrivals[row] - patience:
                _, expired_row = heappop(expiry_heap)
                if partners[expired_row] == _WAITING:
                    partners[expired_row] = _EXPIRED
            while queue and partners[queue[0]] != _WAITING:
                queue.popleft()
            if queue and numbers[queue[0]] + numbers[row] == sums[row]:
                partners[row], partners[queue[0]] = queue[0], row
            else:
                queue.append(row)
                heappush(expiry_heap, (arrivals[row], row))
    partner_idx = np.array(partners)
    labels = pa.array(["paired", "waiting", "expired"]).take(
        -np.minimum(partner_idx, 0)
    )
    partner_seq = events["seq"].take(pa.array(partner_idx, mask=partner_idx < 0))
    outcomes = events.append_column("partner_seq", partner_seq).append_column(
        "outcome", labels
    )
    return outcomes, (partner_idx == _WAITING) & (
        np.arange(len(events)) >= boundaries[-2]
    )
