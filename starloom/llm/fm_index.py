"""A compressed full-text index (FM-index) over one shard, with vectorized multi-pattern search."""

import numpy as np

SEPARATOR = 0


class WaveletTree:
    """An integer sequence stored as a wavelet matrix, with one packed bit vector per bit position.

    Each level stably sorts the values by one bit, most significant first. A cumulative popcount per
    64-bit word maps a position to the next level in constant time.
    """

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values & (1 << shift)) != 0
            words = np.zeros(len(values) // 64 + 1, "<u8")
            packed = np.packbits(bits, bitorder="little")
            words.view(np.uint8)[: len(packed)] = packed
            cumulative_ones = np.cumsum(np.bitwise_count(words), dtype=np.int32)
            self._levels.append(
                (shift, words, cumulative_ones, len(values) - int(cumulative_ones[-1]))
            )
            values = np.concatenate([values.compress(~bits), values.compress(bits)])

    def follow(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before its position) plus a per-symbol offset."""
        for shift, words, cumulative_ones, n_zeros in self._levels:
            rank1 = _rank1(words, cumulative_ones, positions)
            rank0 = positions - rank1
            positions = rank0 + ((symbols >> shift) & 1) * (rank1 + n_zeros - rank0)
        return positions

    def least(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum value in each interval, given a row of starts and a row of ends."""
        minimums = np.zeros(intervals.shape[1], np.int64)
        for shift, words, cumulative_ones, n_zeros in self._levels:
            rank1 = _rank1(words, cumulative_ones, intervals)
            rank0 = intervals - rank1
            all_ones = rank0[0] == rank0[1]
            minimums += all_ones * (1 << shift)
            intervals = rank0 + all_ones * (rank1 + n_zeros - rank0)
        return minimums


def _rank1(
    words: np.ndarray, cumulative_ones: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_indices = positions >> 6
    remaining_bits = words.take(word_indices) >> (positions & 63).view(np.uint64)
    return cumulative_ones.take(word_indices) - np.bitwise_count(remaining_bits)


class FMIndex:
    """An FM-index that stores a text's Burrows-Wheeler transform and suffix array as wavelet trees.

    The text consists of passages of positive symbols, each terminated by `SEPARATOR`, and is not
    retained. Matches never cross a separator.
    """

    def __init__(self, text: np.ndarray):
        suffix_array = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffix_array - 1].astype(np.int32))
        self._positions = WaveletTree(suffix_array.astype(np.int32))
        self._size = len(text)
        counts = np.bincount(text)
        symbols = np.arange(len(counts))
        rank_offsets = self._preceding.follow(symbols, np.zeros_like(symbols))
        self._first_rows = np.cumsum(counts) - counts - rank_offsets

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, limits: np.ndarray, min_length: int
    ) -> np.ndarray:
        """Return the length of the longest match ending at each of `ends`, or 0 below `min_length`.

        A match is a substring of `query` with an occurrence in the indexed text that ends at or
        before the corresponding limit. Backward search extends all matches one symbol at a time.
        """
        lengths = np.zeros(len(ends), np.int64)
        masked_query = np.where(query < len(self._first_rows), query, SEPARATOR)
        # Append a sentinel: reading before the start of the query wraps around to this separator.
        query = np.append(masked_query, SEPARATOR).astype(np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        last_checked_counts = np.zeros(len(ends), np.int64)
        length = 0
        while len(active):
            length += 1
            symbols = query[ends[active] - length]
            intervals = self._first_rows[symbols] + self._preceding.follow(
                symbols, intervals
            )
            occurrences = np.where(symbols == SEPARATOR, 0, intervals[1] - intervals[0])
            has_match = occurrences > 0
            # Defer the limit check until the match is unique or reaches `min_length`, and repeat
            # it only when the occurrence count drops.
            needs_check = has_match & (occurrences != last_checked_counts[active])
            if length < min_length:
                needs_check &= occurrences == 1
            if needs_check.any():
                check_indices = active[needs_check]
                has_match[needs_check] = (
                    self._positions.least(intervals.compress(needs_check, 1)) + length
                    <= limits[check_indices]
                )
                last_checked_counts[check_indices] = occurrences[needs_check]
            active = active[has_match]
            intervals = intervals.compress(has_match, 1)
            if length >= min_length:
                lengths[active] = length
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Separators sort first, ordered by position."""
    is_separator = text == SEPARATOR
    separator_ranks = np.cumsum(is_separator)
    ranks = np.where(is_separator, separator_ranks, text + separator_ranks[-1])
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if ranks[order[-1]] == len(text):
            return order
        prefix_length *= 2
