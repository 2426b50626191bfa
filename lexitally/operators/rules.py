"""Built-in functions for the ``user_code`` operators, which also serve as examples for writing your own."""

import re
from collections.abc import Iterator

import numpy as np

from lexitally.operators.user_code import GroupValues, Partials

_CAPITALIZED_WORD = re.compile(r"[A-Z](?<![A-Za-z0-9].)[A-Za-z0-9]*")


def capitalized_tokens(row) -> Iterator[tuple[int, int, int, str]]:
    """Row function: yield each capitalized word in a line with its offset in code points."""
    for match in _CAPITALIZED_WORD.finditer(row.line or ""):
        yield row.file_id, row.byte_offset, match.start(), match.group()


def lower_median(key: tuple, values: GroupValues) -> Iterator[tuple]:
    """Group function: yield the key with its value count, distinct count and lower median."""
    median_rank = (len(values) + 1) // 2
    n_seen, n_distinct, median = 0, 0, None
    for value, count in values.runs:
        if n_seen < median_rank:
            median = value
        n_seen += count
        n_distinct += 1
    yield *key, n_seen, n_distinct, median


def strongest_weight(left: Partials, right: Partials) -> Partials:
    """Merge function: keep the weight of greater magnitude (the positive one on a tie) and sum the counts."""
    low = np.minimum(left["strongest_weight"], right["strongest_weight"])
    high = np.maximum(left["strongest_weight"], right["strongest_weight"])
    # Compare as uint64 because the absolute value of the minimum int64 overflows int64.
    use_low = np.abs(low).astype(np.uint64) > np.abs(high).astype(np.uint64)
    return {
        "strongest_weight": np.where(use_low, low, high),
        "n_values": left["n_values"] + right["n_values"],
    }
