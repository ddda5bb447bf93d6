"""Brute-force, row-by-row reference implementations of the library's logic."""

import json
import re
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cache

from tests.helpers import LONG_MAX, LONG_MIN

INVALID = object()


class JsonObjectMembers(list):
    """The (name, value) pairs of a JSON object, preserving duplicate keys."""


def parse_first_json_value(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_decimal(literal):
        mantissa, _, exponent = literal.lower().partition("e")
        return Decimal(f"{mantissa}e{max(-9999, min(int(exponent or 0), 9999))}")

    decoder = json.JSONDecoder(
        parse_float=parse_decimal,
        parse_constant=reject_constant,
        object_pairs_hook=JsonObjectMembers,
    )
    try:
        text = (payload or b"").decode(errors="surrogateescape").lstrip(" \t\r\n")
        value, end = decoder.raw_decode(text)
        text[:end].encode()
    except ValueError:
        return INVALID
    return value if text[0] in '{["' or text[end : end + 1] in " \t\r\n" else INVALID


def _has_duplicate_field(value):
    if isinstance(value, JsonObjectMembers):
        return len(dict(value)) < len(value) or any(
            _has_duplicate_field(v) for _, v in value
        )
    return isinstance(value, list) and any(map(_has_duplicate_field, value))


def json_type(value):
    if value is INVALID or _has_duplicate_field(value):
        return "invalid"
    type_names = {
        JsonObjectMembers: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def _is_long(value):
    return type(value) is int and LONG_MIN <= value <= LONG_MAX


def parse_event_number(payload):
    value = parse_first_json_value(payload)
    if isinstance(value, JsonObjectMembers):
        if [name for name, _ in value] not in ([], ["num"]):
            return None
        value = dict(value).get("num")
        if value is None or value == "":
            return 0
        if isinstance(value, Decimal) and value.copy_abs() < 10**20:
            value = int(value)
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+ *", value):
        value = int(value)
    return value if _is_long(value) else None


def rejection_reason(payload):
    value = parse_first_json_value(payload)
    if not payload:
        return "no_payload"
    if json_type(value) == "invalid":
        return "malformed"
    if isinstance(value, JsonObjectMembers) and set(dict(value)) - {"num"}:
        return "unknown_field"
    return "bad_value"


def parse_integer_record(payload, field_names):
    value = parse_first_json_value(payload)
    if isinstance(value, JsonObjectMembers):
        if all(name in field_names and (v is None or _is_long(v)) for name, v in value):
            return tuple(dict(value).get(name) for name in field_names)
    return None


def pair_numbers(numbers, pair_sum):
    """Return the matched (first position, second position) pairs and the unmatched positions."""
    pairs, unmatched = [], []
    for position, num in enumerate(numbers):
        if num is None or not 0 <= num <= pair_sum:
            continue
        partner = next((p for p in unmatched if numbers[p] + num == pair_sum), None)
        if partner is None:
            unmatched.append(position)
        else:
            unmatched.remove(partner)
            pairs.append((partner, position))
    return pairs, unmatched


def outcomes_with_expiry(events, pair_sum, patience, end_time=None):
    """Return ``{seq: (outcome, partner)}`` for events given as ``(seq, num, arrival_time)``."""
    outcomes, queues = {}, defaultdict(list)

    def evict_expired(queue, now):
        for event in [event for event in queue if now - event[2] > patience]:
            queue.remove(event)
            outcomes[event[0]] = ("expired", None)

    for seq, num, arrival_time in sorted(events):
        if num is None or not 0 <= num <= pair_sum:
            continue
        queue = queues[min(num, pair_sum - num)]
        evict_expired(queue, arrival_time)
        partner = next((event for event in queue if event[1] + num == pair_sum), None)
        if partner:
            queue.remove(partner)
            outcomes[seq], outcomes[partner[0]] = ("paired", partner[0]), (
                "paired",
                seq,
            )
        else:
            queue.append((seq, num, arrival_time))
            outcomes[seq] = ("waiting", None)
    if end_time is not None:
        for queue in queues.values():
            evict_expired(queue, end_time)
    return outcomes


def greedy_steps(numbers, pair_sums):
    """Return ``(step, sum, pairs, remaining)`` for each greedy matching step on one topic."""
    unmatched_counts = Counter(num for num in numbers if num is not None and num >= 0)

    def count_matched(pair_sum):
        return Counter(
            {
                n: (
                    c - c % 2
                    if 2 * n == pair_sum
                    else min(c, unmatched_counts[pair_sum - n])
                )
                for n, c in unmatched_counts.items()
            }
        )

    steps = []
    while pair_sums:
        best_sum = max(
            sorted(pair_sums), key=lambda pair_sum: count_matched(pair_sum).total()
        )
        matched_counts = count_matched(best_sum)
        if not matched_counts.total():
            break
        unmatched_counts -= matched_counts
        steps.append(
            (
                len(steps) + 1,
                best_sum,
                matched_counts.total() // 2,
                unmatched_counts.total(),
            )
        )
    return steps


def max_near_sum_matching(numbers, pair_sum):
    """Return the size of a maximum matching, found by exhaustive search."""

    @cache
    def max_matching_size(remaining):
        if len(remaining) < 2:
            return 0
        first, rest = remaining[0], remaining[1:]
        partner_indices = (
            i for i, num in enumerate(rest) if abs(first + num - pair_sum) <= 1
        )
        return max(
            [
                max_matching_size(rest),
                *(
                    1 + max_matching_size(rest[:i] + rest[i + 1 :])
                    for i in partner_indices
                ),
            ]
        )

    return max_matching_size(tuple(sorted(numbers)))
