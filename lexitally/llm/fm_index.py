"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized multi-phrase search."""

import numpy as np

from lexitally.llm.words import sizes_to_offsets, concat_ranges

# Padding for shorter phrases. Also the end-of-text sentinel, so it must not occur in the input text.
NO_SYMBOL = 0


class FMIndex:
    """The Burrows-Wheeler transform of a sequence of positive integers, with a sampled suffix array.

    Args:
        alphabet_size: Exclusive upper bound on the symbols in the text and in the search phrases.
        sample_every: Interval between sampled text positions. Locating a match takes fewer steps than this.
    """

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, sample_every: int = 8
    ) -> None:
        text = np.append(symbols, NO_SYMBOL).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._transform = _WaveletTree(
            text[suffixes - 1], (alphabet_size - 1).bit_length()
        )
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run backward search for each row of ``phrases``, returning the row index and text offset of every match."""
        active_ids = np.arange(len(phrases))
        intervals = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active_ids]
            intervals = np.where(
                symbols == NO_SYMBOL,
                intervals,
                self._transform.step_back(intervals, symbols),
            )
            has_match = intervals[0] < intervals[1]
            active_ids = active_ids[has_match]
            intervals = intervals[:, has_match]
        counts = intervals[1] - intervals[0]
        return np.repeat(active_ids, counts), self._locate(
            concat_ranges(intervals[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.step_back(rows[~is_sampled])
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order. The last symbol must be unique.

    Uses prefix doubling: each iteration doubles the ranked prefix length and re-sorts only tied suffixes.
    """
    size = len(text)
    bit_width = len(text).bit_length()
    rank = sizes_to_offsets(np.bincount(text))[text]
    tied, prefix_len = np.arange(size), 1
    while len(tied):
        keys, tied = _sort_by_key(
            (rank[tied] << bit_width) | rank.take(tied + prefix_len, mode="clip"),
            tied,
            bit_width,
        )
        prev_rank = keys >> bit_width
        idx = np.arange(len(keys))
        is_boundary = np.diff(keys, prepend=-1) != 0
        was_boundary = np.diff(prev_rank, prepend=-1) != 0
        rank[tied] = (
            prev_rank
            + np.maximum.accumulate(idx * is_boundary)
            - np.maximum.accumulate(idx * was_boundary)
        )
        tied = tied[~(is_boundary & np.roll(is_boundary, -1))]
        prefix_len = 2 * prefix_len
    suffixes = np.empty(size, np.int32)
    suffixes[rank] = np.arange(size)
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, bit_width: int
) -> tuple[np.ndarray, np.ndarray]:
    if 3 * bit_width > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    # Sorting packed key/value integers is several times faster than argsort.
    packed = np.sort((keys << bit_width) | values)
    return packed >> bit_width, packed & ((1 << bit_width) - 1)


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level, in the matrix layout of Claude and Navarro (2012).

    Levels partition on the least significant bit first, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self._levels = []
        for level in range(depth):
            is_bit_set = symbols & (1 << level) != 0
            self._levels.append(_RankBitVector(is_bit_set))
            symbols = np.concatenate(
                [symbols.compress(~is_bit_set), symbols.compress(is_bit_set)]
            )

    def step_back(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Apply the LF mapping (count of smaller symbols plus rank). ``symbols`` defaults to those at ``positions``."""
        for level, bits in enumerate(self._levels):
            is_bit_set = (
                bits.at(positions) if symbols is None else symbols & (1 << level) != 0
            )
            ones_before = bits.rank(positions)
            positions = np.where(
                is_bit_set, bits.n_zeros + ones_before, positions - ones_before
            )
        return positions
