"""The Arrow UDF for rolling percentiles, which is the only Python code in the library that runs on executors."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa


def make_window_percentile_fn(
    key: str, quantile: float
) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` function that computes the percentile of each window in a group.

    The input table holds value rows (`at`, `value`) and window rows (`at`, `window`, `start`, `end`) for any number of
    keys. `below` and `above` count a window's omitted values, which are known to lie on either side of the percentile.
    The function is self-contained, so this package does not need to be installed on executors.
    """

    def kth_smallest(ranks, start, stop, k):
        """Return the k-th smallest of ranks[start:stop] for many ranges at once, using a wavelet matrix."""
        for bit in reversed(range(int(len(ranks) - 1).bit_length())):
            is_zero_bit = (ranks >> bit) & 1 == 0
            zeros_before = np.concatenate(([0], np.cumsum(is_zero_bit)))
            zeros_in_range = zeros_before[stop] - zeros_before[start]
            go_left = k < zeros_in_range
            start, stop = (
                np.where(
                    go_left,
                    zeros_before[bound],
                    zeros_before[-1] + bound - zeros_before[bound],
                )
                for bound in (start, stop)
            )
            k = np.where(go_left, k, k - zeros_in_range)
            ranks = np.concatenate((ranks[is_zero_bit], ranks[~is_zero_bit]))
        return ranks[start]

    def compute_window_percentiles(group):
        group = group.append_column(
            "owner",
            group[key].combine_chunks().dictionary_encode().indices.cast(pa.int64()),
        )
        windows = group.filter(group["window"].is_valid())
        points = group.filter(group["window"].is_null()).sort_by(
            [("owner", "ascending"), ("at", "ascending")]
        )
        timestamps = np.unique(points["at"].to_numpy())
        values = points["value"].to_numpy()

        def encode_sort_key(table, time_col, side):
            """Encode each row as a single integer that sorts by key and then by time."""
            return table["owner"].to_numpy() * len(timestamps) + np.searchsorted(
                timestamps, table[time_col].to_numpy(), side
            )

        sort_keys = encode_sort_key(points, "at", "left")
        start = np.searchsorted(sort_keys, encode_sort_key(windows, "start", "left"))
        stop = np.searchsorted(sort_keys, encode_sort_key(windows, "end", "right"))
        non_empty = stop > start
        start, stop = start[non_empty], stop[non_empty]
        count_below = windows["below"].to_numpy()[non_empty]
        count_above = windows["above"].to_numpy()[non_empty]

        sorted_indices = np.argsort(values)
        ranks = np.argsort(sorted_indices)
        position = (stop - start + count_below + count_above - 1) * quantile
        lower, upper = (
            values[
                sorted_indices[
                    kth_smallest(
                        ranks,
                        start,
                        stop,
                        round_fn(position).astype(np.int64) - count_below,
                    )
                ]
            ]
            for round_fn in (np.floor, np.ceil)
        )
        percentiles = np.zeros(len(non_empty))
        percentiles[non_empty] = lower + (upper - lower) * (
            position - np.floor(position)
        )
        return windows.select([key, "at", "window"]).append_column(
            "found", pa.array(percentiles, mask=~non_empty)
        )

    return compute_window_percentiles
