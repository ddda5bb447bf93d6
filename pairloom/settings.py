"""Defaults and validation for job and producer parameters."""

DEFAULT_PAIR_SUM = 12
DEFAULT_SEED = 0

# Fallback values for unspecified producer settings.
PRODUCER_DEFAULTS = {
    "events_per_second": 1,
    "lower_bound": 0,
    "upper_bound": 12,
    "corrupt_probability": 0.01,
}

# For jobs that don't depend on file order: split a large backlog into separately committed batches.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(256 * 2**30)}

# Producers generate unsigned 32-bit integers.
MAX_PRODUCED_NUMBER = 2**32 - 1


def check_pair_sum(pair_sum: object) -> int:
    """Return ``pair_sum`` if it is a 64-bit integer. Negative sums are valid but yield no pairs."""
    if isinstance(pair_sum, bool) or not isinstance(pair_sum, int):
        raise ValueError(f"the pair sum must be an integer, not {pair_sum!r}")
    if not -(2**63) <= pair_sum < 2**63:
        raise ValueError(f"the pair sum must fit 64 bits, unlike {pair_sum}")
    return pair_sum


def check_probability(probability: float) -> float:
    """Return ``probability`` if it is between 0 and 1, inclusive."""
    if not 0 <= probability <= 1:
        raise ValueError(
            f"a probability must lie between 0 and 1, unlike {probability}"
        )
    return probability
