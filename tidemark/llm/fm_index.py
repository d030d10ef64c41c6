"""An FM-index built by each task over its shard, with search vectorised across all of the shard's passages."""

import numpy as np

from tidemark.llm.batches import offsets, concat_ranges


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self._ones_before = offsets(np.bitwise_count(self._words)).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


class WaveletTree:
    """A symbol sequence stored in space close to its entropy, with support for rank queries.

    Each node splits its symbol range to balance occurrence counts, so frequent symbols have short paths.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = cum_counts = offsets(np.bincount(symbols, minlength=2))
        low = np.array([0])
        high = np.array([len(cum_counts) - 1])
        bits = []
        sizes = []
        pivots = []
        children = []
        n_nodes = 0
        while len(low):
            pivots.append(
                np.clip(
                    np.searchsorted(
                        cum_counts, (cum_counts[low] + cum_counts[high]) // 2
                    ),
                    low + 1,
                    high - 1,
                )
            )
            sizes.append(cum_counts[high] - cum_counts[low])
            bits.append(symbols >= np.repeat(pivots[-1], sizes[-1]))
            n_nodes += len(low)
            low = np.concatenate([low, pivots[-1]])
            high = np.concatenate([pivots[-1], high])
            is_internal = high - low > 1
            children.append(
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T.ravel()
            )
            symbols = np.concatenate(
                [symbols.compress(~bits[-1]), symbols.compress(bits[-1])]
            )
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low, high = low[is_internal], high[is_internal]
        self._bits = BitVector(np.concatenate(bits))
        self._pivot = np.concatenate(pivots)
        self._children = np.concatenate(children)
        self._start = offsets(np.concatenate(sizes))[:-1]
        self._ones_before = self._bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in the corresponding column of `positions`."""
        counts = np.empty_like(positions)
        pending = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(pending):
            go_right = symbols >= self._pivot.take(node)
            ones = self._bits.rank(
                self._start.take(node) + positions
            ) - self._ones_before.take(node)
            positions = np.where(go_right, ones, positions - ones)
            node = self._children.take(2 * node + go_right)
            if len(at_leaf := np.flatnonzero(node < 0)):
                counts[:, pending[at_leaf]] = positions[:, at_leaf]
                active = np.flatnonzero(node >= 0)
                pending = pending[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return counts


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and the longest common prefix (LCP) array with -1 at both ends.

    Zeros terminate passages and are treated as distinct, so the longest passage bounds the number of doubling rounds.
    """
    is_terminator = text == 0
    keys = np.where(
        is_terminator, np.cumsum(is_terminator), len(text) + text.astype(np.int64)
    )
    ranks = []
    while True:
        suffix_array = np.argsort(keys)
        rank = np.empty(len(text), np.int32)
        rank[suffix_array] = offsets(np.diff(keys[suffix_array]) > 0)
        if rank[suffix_array[-1]] == len(text) - 1:
            break
        keys = rank.astype(np.int64) * len(text) + np.roll(rank, -(1 << len(ranks)))
        ranks.append(rank)
    lcp = np.zeros(len(text) - 1, np.int64)
    for power, rank in reversed(list(enumerate(ranks))):
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << power
        )
    return suffix_array, np.concatenate([[-1], lcp, [-1]]).astype(np.int32)


def _nearest_smaller(values: np.ndarray, direction: int) -> np.ndarray:
    """Find the index of the nearest smaller value in `direction` for each interior position.

    The first and last values must be smaller than all others.
    """
    nearest = np.arange(len(values), dtype=np.int32) + direction
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest


class FMIndex:
    """The Burrows-Wheeler transform of passages, stored as a wavelet tree. The text and suffix array are discarded.

    Passages are given as concatenated zero-based `symbols` and their `lengths`. Those flagged in `is_duplicated` count
    twice.
    """

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, is_duplicated: np.ndarray
    ):
        text = np.zeros(len(symbols) + len(lengths), np.int32)
        text[concat_ranges(offsets(lengths + 1)[:-1], lengths)] = symbols + 1
        suffix_array, self._common = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._doubled = BitVector(np.repeat(is_duplicated, lengths + 1)[suffix_array])
        self._enclosing = np.stack(
            [_nearest_smaller(self._common, -1), _nearest_smaller(self._common, 1)]
        )

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the suffix intervals after prepending a symbol to each match."""
        return self._transform.smaller[symbols + 1] + self._transform.rank(
            symbols + 1, intervals
        )

    def _occurrences(self, intervals: np.ndarray) -> np.ndarray:
        low, high = intervals + self._doubled.rank(intervals)
        return high - low

    def _shorten(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval and length of each match's longest prefix that occurs more often than the match."""
        low, high = intervals
        boundary = np.where(self._common[low] >= self._common[high], low, high)
        return self._enclosing[:, boundary], self._common[boundary]

    def matching_statistics(
        self, symbols: np.ndarray, lengths: np.ndarray, min_occurrences: int
    ) -> np.ndarray:
        """Return, for each query position, the length of the longest match occurring at least `min_occurrences` times.

        Passages are scanned right to left. If a symbol cannot be prepended to the match, the match is shortened and
        the symbol is retried (Ohlebusch, Gog and Kügel, 2010). All symbols must occur in the index.
        """
        longest = np.zeros(len(symbols), np.int64)
        bounds = offsets(lengths)
        starts = bounds[:-1]
        positions = bounds[1:] - 1
        match_len = np.zeros(len(lengths), np.int64)
        intervals = np.repeat([[0], [len(self._common) - 1]], len(lengths), axis=1)
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            match_len = match_len[active]
            intervals = intervals.take(active, axis=1)
            extended = self._prepend(symbols[positions], intervals)
            found = self._occurrences(extended) >= min_occurrences
            retry = ~found & (match_len > 0)
            intervals = np.where(found, extended, intervals)
            match_len = match_len + found
            intervals[:, retry], match_len[retry] = self._shorten(intervals[:, retry])
            longest[positions] = match_len
            positions = positions - ~retry
        return longest
