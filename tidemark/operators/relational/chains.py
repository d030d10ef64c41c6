"""Graph traversal by pointer doubling: a chain of n edges takes about log2(n) joins."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.functions.clock import to_micros
from tidemark.operators.relational.skew import split_hot_keys
from tidemark.operators.relational.timeline import Timeline
from tidemark.session import materialize

_BLOCK_SIZE = 512


def _materialize_with_counts(
    df: DataFrame, *conditions: str
) -> tuple[DataFrame, list[int]]:
    """Materialize `df` and count the rows matching each condition in the same pass."""
    observation = Observation()
    count_aggs = [
        F.expr(f"count_if({condition}) AS n{index}")
        for index, condition in enumerate(conditions)
    ]
    materialized_df = materialize(df.observe(observation, *count_aggs))
    return materialized_df, [
        observation.get[f"n{index}"] for index in range(len(conditions))
    ]


def resolve_chain_ends(edges_df: DataFrame) -> DataFrame:
    """Follow `target` pointers from every `node` to the end of its chain.

    Returns `node`, `last`, `hops` and `ending`. `ending` is 'stop' if the chain reaches a null target, 'unknown' if a
    target refers to a missing node, and 'loop' if the chain enters a cycle. `last` is the final node reached.
    """
    initial_ending_sql = "IF(target IS NULL, 'stop', NULL) AS ending"
    paths_df = edges_df.selectExpr(
        "node", "node AS last", "target", "0L AS hops", initial_ending_sql
    )
    unresolved_count = None
    while True:
        successors_df = paths_df.selectExpr(
            "node AS target", "struct(last, target, hops, ending) AS ahead"
        )
        extended_df = (
            paths_df.filter("ending IS NULL")
            .join(successors_df, "target", "left")
            .selectExpr(
                "node",
                "coalesce(ahead.last, last) AS last",
                "ahead.target",
                "coalesce(hops + 1 + ahead.hops, hops) AS hops",
                "IF(ahead IS NULL, 'unknown', ahead.ending) AS ending",
            )
        )
        previous_count = unresolved_count
        resolved_df = paths_df.filter("ending IS NOT NULL")
        paths_df, (unresolved_count,) = _materialize_with_counts(
            resolved_df.unionByName(extended_df), "ending IS NULL"
        )
        # Each iteration resolves at least one node of any unresolved finite chain, so no progress means only cycles remain.
        if unresolved_count in (0, previous_count):
            return paths_df.selectExpr(
                "node", "last", "hops", "coalesce(ending, 'loop') AS ending"
            )


def find_shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return every `target` reachable from each `node`, with the minimum `hops`. A node on a cycle reaches itself.

    Edges must be distinct. Each iteration doubles the search depth: a shortest path of more than k and up to 2k hops
    is a path of exactly k hops followed by one of at most k.
    """
    paths_df = edges_df.selectExpr("node", "target", "1L AS hops")
    depth = 1
    frontier_size = True
    while frontier_size:
        successors_df = paths_df.selectExpr(
            "node AS target", "target AS onward", "hops AS more"
        )
        extended_df = (
            paths_df.filter(f"hops = {depth}")
            .join(successors_df, "target")
            .selectExpr("node", "onward", "hops + more")
        )
        shortest_df = (
            paths_df.union(extended_df)
            .groupBy("node", "target")
            .agg(F.min("hops").alias("hops"))
        )
        depth *= 2
        paths_df, (frontier_size,) = _materialize_with_counts(
            shortest_df, f"hops = {depth}"
        )
    return paths_df


def throttle(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    cooldown: timedelta,
    census: DataFrame | None = None,
) -> DataFrame:
    """Emit an event only if no event with the same key was emitted less than `cooldown` before it.

    Returns the keys, `time_col` and `suppressed`, the number of events suppressed by each emitted one. Suppressed
    events do not extend the cooldown, so each decision depends on the last emitted event, which no window frame can
    express. Timestamps must be unique per key. `census` is used for hot key detection; see `split_hot_keys`.
    """
    regular_df, hot_df = split_hot_keys(
        events_df.select(*keys, F.unix_micros(time_col).alias("_at")), keys, census
    )
    emitted_df = _throttle_by_fold(regular_df, keys, to_micros(cooldown))
    if hot_df is not None:
        emitted_df = emitted_df.unionByName(
            _throttle_by_pointer_doubling(hot_df, list(keys), to_micros(cooldown))
        )
    return emitted_df.select(
        *keys, F.timestamp_micros("_at").alias(time_col), "suppressed"
    )


def _throttle_by_fold(
    events_df: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    # Appending copies the array, so emitted events are buffered in fixed-size blocks and only the last block grows.
    fold_sql = f"""aggregate(
        slice(times, 2, size(times)),
        named_struct(
            'last', named_struct('_at', times[0], 'suppressed', 0L),
            'block', CAST(array() AS array<struct<_at bigint, suppressed bigint>>),
            'full', CAST(array() AS array<array<struct<_at bigint, suppressed bigint>>>)),
        (state, now) -> IF(
            now - state.last._at < {cooldown_micros},
            named_struct(
                'last', named_struct('_at', state.last._at, 'suppressed', state.last.suppressed + 1),
                'block', state.block,
                'full', state.full),
            named_struct(
                'last', named_struct('_at', now, 'suppressed', 0L),
                'block', array_append(IF(size(state.block) < {_BLOCK_SIZE}, state.block, array()), state.last),
                'full', IF(size(state.block) < {_BLOCK_SIZE}, state.full, array_append(state.full, state.block)))),
        state -> concat(flatten(state.full), state.block, array(state.last)))"""
    sorted_times_df = events_df.groupBy(*keys).agg(
        F.expr("sort_array(collect_list(_at)) AS times")
    )
    return sorted_times_df.selectExpr(*keys, f"inline({fold_sql})")


def _throttle_by_pointer_doubling(
    events_df: DataFrame, keys: list[str], cooldown_micros: int
) -> DataFrame:
    """Link each event to the first one after its cooldown, then keep those reachable from the key's first event."""
    markers_df = events_df.selectExpr(
        *keys,
        "_at",
        f"stack(2, _at, 1, _at + {cooldown_micros}, 0) AS (_mark_at, _is_event)",
    )
    running_counts_df = (
        Timeline.of(markers_df, keys, ["_mark_at", "_is_event"])
        .running(sums={"_seen": "_is_event"})
        .rows
    )
    numbered_df = materialize(
        running_counts_df.groupBy(*keys, "_at").agg(
            F.expr("min(_seen) AS node"), F.expr("max(_seen) + 1 AS target")
        )
    )
    node_keys = [*keys, "node"]
    target_keys = [*keys, "target"]
    edges_df = numbered_df.select(*node_keys, "target")
    visited_df = edges_df.filter("node = 1").select(*node_keys)
    while True:
        newly_visited_df = edges_df.join(visited_df, node_keys, "left_semi").selectExpr(
            *keys, "target AS node"
        )
        visited_df = materialize(visited_df.unionByName(newly_visited_df))
        successors_df = edges_df.selectExpr(*keys, "node AS target", "target AS onward")
        # Only the first event and edge targets are reachable, so pruning the other nodes shrinks the edge set quickly.
        candidates_df = (
            edges_df.selectExpr(*keys, "target AS node")
            .unionByName(visited_df)
            .distinct()
        )
        doubled_df = (
            edges_df.join(candidates_df, node_keys, "left_semi")
            .join(successors_df, target_keys)
            .selectExpr(*node_keys, "onward AS target")
        )
        edges_df, (unresolved_count,) = _materialize_with_counts(doubled_df, "node = 1")
        if not unresolved_count:
            return numbered_df.join(visited_df, node_keys, "left_semi").selectExpr(
                *keys, "_at", "target - node - 1 AS suppressed"
            )
