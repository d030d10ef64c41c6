"""Compute the incremental changes that a micro-batch makes to a stored result.

In order-dependent logic, a late row can invalidate results already written: it may merge two bursts, or open an
incident earlier. Spark's stateful operators cannot retract output and would have to drop such rows. These functions
instead replay each key from its earliest row in the batch, and return only the `TableDiff` against the stored result.
"""

from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.values import percent
from tidemark.operators.operations import logs
from tidemark.operators.operations.alerts import COOLDOWN
from tidemark.operators.operations.anomalies import candidate_severity
from tidemark.operators.operations.endpoints import BURST_GAP
from tidemark.operators.relational.chains import throttle
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.timeline import sessionize
from tidemark.operators.warehouse.incidents import SCOPE, incident_history
from tidemark.session import materialize

ALERT_KEY = ["alert_type", "service_name"]

_COUNT_CONDITIONS = {
    "request_count": logs.IS_REQUEST,
    "error_count": logs.IS_SERVER_ERROR,
    "error_log_count": logs.IS_LOGGED_ERROR,
}


def prepare_lines_for_counting(entries_df: DataFrame) -> DataFrame:
    """Return each service log line, including duplicates, with a 0/1 indicator for each hourly count."""
    count_exprs = (
        f"IF({condition}, 1L, 0L) AS {name}"
        for name, condition in _COUNT_CONDITIONS.items()
    )
    return logs.filter_service_lines(entries_df).selectExpr(
        "log_id", "service_name", "ts", *count_exprs
    )


def aggregate_hourly_counts(
    df: DataFrame, previous_counts_df: DataFrame | None = None
) -> DataFrame:
    """Aggregate deduplicated `prepare_lines_for_counting` output by service and hour, adding any previous counts."""
    if previous_counts_df is not None:
        df = df.unionByName(
            previous_counts_df.withColumnRenamed("window_start", "ts"),
            allowMissingColumns=True,
        )
    hourly_groups = df.groupBy("service_name", F.window("ts", "1 hour"))
    return hourly_groups.agg(
        *(F.sum(name).alias(name) for name in _COUNT_CONDITIONS)
    ).select(
        "service_name",
        F.expr("window.start AS window_start"),
        "request_count",
        "error_count",
        percent("error_count", "request_count").alias("error_rate_pct"),
        "error_log_count",
    )


class TableDiff(NamedTuple):
    """The rows to insert into and delete from a stored table."""

    added: DataFrame
    withdrawn: DataFrame

    @classmethod
    def between(cls, old_df: DataFrame, new_df: DataFrame) -> Self:
        signed_df = old_df.selectExpr("*", "-1 AS sign").union(
            new_df.selectExpr(*old_df.columns, "1")
        )
        net_df = materialize(
            signed_df.groupBy(*old_df.columns)
            .agg(F.sum("sign").alias("sign"))
            .filter("sign != 0")
        )
        return cls(
            net_df.filter("sign > 0").drop("sign"),
            net_df.filter("sign < 0").drop("sign"),
        )


def compute_replay_windows(batch_df: DataFrame) -> DataFrame:
    """Return the initial replay window (`since`, `until`) for each key in a batch of alert candidates."""
    bounds = F.min("fired_at").alias("since"), (F.max("fired_at") + COOLDOWN).alias(
        "until"
    )
    return batch_df.groupBy(*ALERT_KEY, "bucket").agg(*bounds)


def replay_alerts(
    windows_df: DataFrame, candidates_df: DataFrame, alerts_df: DataFrame
) -> tuple[TableDiff, DataFrame]:
    """Re-evaluate each key's candidates in its replay window, respecting the cooldown of alerts emitted just before it.

    If the replayed and stored alerts match in the window's last cooldown period, all later alerts match too. Returns
    the diff for the keys that have converged, and the windows of the remaining keys, which must be replayed further.
    """
    fired_at = F.col("fired_at")
    since = F.col("since")
    until = F.col("until")

    def filter_to_window(df: DataFrame, start: Column = since) -> DataFrame:
        return join_skewed_lookup(df.drop("bucket"), windows_df, ALERT_KEY).filter(
            fired_at.between(start, until)
        )

    event_key = [*ALERT_KEY, "fired_at"]
    prior_alerts_df = filter_to_window(alerts_df, since - COOLDOWN).filter(
        fired_at < since
    )
    replay_input_df = (
        filter_to_window(candidates_df)
        .select(event_key)
        .union(prior_alerts_df.select(event_key))
        .distinct()
    )
    replayed_df = throttle(
        replay_input_df, ALERT_KEY, "fired_at", COOLDOWN, census=candidates_df
    )
    diff = TableDiff.between(
        filter_to_window(alerts_df),
        filter_to_window(replayed_df).withColumn("severity", candidate_severity()),
    )
    changed_df = diff.added.union(diff.withdrawn)
    pending_df = (
        changed_df.filter(fired_at > until - COOLDOWN)
        .select(*windows_df.columns)
        .distinct()
    )
    return (
        TableDiff(
            *(
                df.join(pending_df, ALERT_KEY, "left_anti").select(*alerts_df.columns)
                for df in diff
            )
        ),
        pending_df,
    )


def build_incident_events(incidents_df: DataFrame) -> DataFrame:
    """Return an 'opened' event for each row of `incident_history`, and a 'resolved' event for each resolved one."""
    events_df = incidents_df.selectExpr(
        """stack(2, opened_result_id, 'opened', opened_at, resolved_result_id, 'resolved', resolved_at)
           AS (result_id, event_type, event_at)""",
        "opened_result_id",
        *SCOPE,
        "severity",
        "opened_at",
    )
    return events_df.filter("result_id IS NOT NULL")


def replay_events(
    batch_df: DataFrame, results_df: DataFrame, events_df: DataFrame, open_df: DataFrame
) -> tuple[TableDiff, DataFrame]:
    """Replay each scope's events from its earliest result in the batch. Return the diff and the updated open incidents.

    An incident that was open at the replay start is either still open or was resolved since, so earlier events need
    not be read. Its opening result is used to seed the replay.
    """
    starts_df = batch_df.groupBy(*SCOPE, "bucket").agg(F.min("run_ts").alias("since"))

    def add_start_time(df: DataFrame) -> DataFrame:
        return join_skewed_lookup(df.drop("bucket"), starts_df, SCOPE)

    recent_events_df = add_start_time(events_df).filter("event_at >= since")
    open_at_start_df = (
        add_start_time(open_df)
        .unionByName(recent_events_df)
        .filter("opened_at < since")
    )
    status_expr = "IF(severity = 'critical', 'fail', 'warn')"
    seed_df = open_at_start_df.selectExpr(
        *SCOPE, "opened_at", "opened_result_id", status_expr
    )
    replay_input_df = (
        add_start_time(results_df)
        .filter("run_ts >= since")
        .select(*SCOPE, "run_ts", "result_id", "status")
    )
    history_df = materialize(
        incident_history(replay_input_df.union(seed_df), census=results_df)
    )
    replayed_df = add_start_time(build_incident_events(history_df)).filter(
        "event_at >= since"
    )
    unresolved_df = add_start_time(
        build_incident_events(history_df.filter("resolved_at IS NULL"))
    ).select(*open_df.columns)
    return (
        TableDiff.between(recent_events_df.select(*events_df.columns), replayed_df),
        unresolved_df.unionByName(open_df.join(starts_df, SCOPE, "left_anti")),
    )


def merge_bursts(lines_df: DataFrame, bursts_df: DataFrame) -> TableDiff:
    """Merge new, deduplicated error lines into the stored bursts and return the diff.

    Only bursts within `BURST_GAP` of the time range of a service's new lines are recomputed.
    """
    bounds = (F.min("ts") - BURST_GAP).alias("since"), (F.max("ts") + BURST_GAP).alias(
        "until"
    )
    joined_df = join_skewed_lookup(
        bursts_df, lines_df.groupBy("service_name").agg(*bounds), ["service_name"]
    )
    adjacent_df = joined_df.filter("ended_at >= since AND started_at <= until").select(
        *bursts_df.columns
    )
    return TableDiff.between(adjacent_df, _merge_adjacent_bursts(lines_df, adjacent_df))


def _merge_adjacent_bursts(lines_df: DataFrame, bursts_df: DataFrame) -> DataFrame:
    """Treat each line as a single-line burst, then merge bursts that are within `BURST_GAP` of each other."""
    single_line_bursts_df = lines_df.selectExpr(
        "service_name",
        "ts AS started_at",
        "ts AS ended_at",
        "1L AS line_count",
        "message AS first_message",
        "log_id AS first_log_id",
    )
    union_df = single_line_bursts_df.unionByName(bursts_df)
    sessions_df = sessionize(
        union_df,
        ["service_name"],
        ["started_at", "first_log_id"],
        "ended_at",
        BURST_GAP,
        "burst",
    )
    merged_df = sessions_df.groupBy("service_name", "burst").agg(
        F.expr("min(struct(started_at, first_log_id, first_message)) AS opening"),
        F.expr("max(ended_at) AS ended_at"),
        F.expr("sum(line_count) AS line_count"),
    )
    return merged_df.select(
        "service_name",
        "opening.started_at",
        "ended_at",
        "line_count",
        "opening.first_message",
        "opening.first_log_id",
    )
