"""Steps for running data quality checks and hourly freshness monitoring of mirrored tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import SYNC_COLUMN, TABLE_KEY
from tidemark.operators.warehouse import check_suite, checks, inventory
from tidemark.operators.warehouse.mirror import get_required_columns
from tidemark.plans.incidents.steps import known_incidents, record_results
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.changes import PendingChange
from tidemark.sources.damage import FaultTolerantReader
from tidemark.sources.summaries import SOURCE_FILE, FileSummaries
from tidemark.sources.workspace import Workspace

_WATCHED_COLUMNS = (*TABLE_KEY, SYNC_COLUMN)


def load_active_table_targets(workspace: Workspace) -> DataFrame:
    """Return the active table-level targets."""
    return workspace.read(tables.TARGETS).filter("status = 'active' AND variable = ''")


def run_table_freshness_check(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Evaluate the freshness of every monitored table from its rows."""
    table_targets = load_active_table_targets(workspace)
    activity = checks.compute_activity(
        workspace.read(tables.MIRROR_ROWS), table_targets
    )
    return checks.check_table_freshness(
        table_targets, workspace.read(tables.WAREHOUSE_TABLES), activity, as_of
    )


def _compute_file_activity(files: FileSummaries, targets: DataFrame) -> DataFrame:
    """Compute per-file activity for all targets. The result depends on their configured columns and column types."""
    scopes = check_suite.checked_scopes(targets)
    rows = files.source.rows
    column_settings = check_suite.NAMING_SETTINGS
    type_map = F.create_map(
        *(F.lit(item) for name_and_type in rows.dtypes for item in name_and_type)
    )
    typed_scopes = scopes.withColumn(
        "types",
        F.array(*(F.try_element_at(type_map, F.col(name)) for name in column_settings)),
    )
    get_columns = partial(get_required_columns, rows, scopes, column_settings)
    return files.of(
        typed_scopes,
        lambda df: checks.compute_activity(df, scopes, [SOURCE_FILE]),
        get_columns,
        [*column_settings, "types"],
    )


def run_checks(
    workspace: Workspace,
    as_of: datetime,
    force_refresh: bool = False,
    suite: Mapping[str, check_suite.Check] = check_suite.CHECKS,
) -> PendingChange[DataFrame]:
    """Run the checks that are due, record their results and incidents, and schedule their tables' next run.

    Except in a dry run, per-file summaries are persisted. Later runs read only new or modified files, plus those that
    may contain a table whose segments or business date have changed.
    """
    targets = workspace.read(tables.TARGETS)
    history = workspace.read(tables.CHECK_RESULTS)
    check_plan = materialize(
        check_suite.plan_checks(targets, history, as_of, force_refresh, suite)
    )
    files = (
        None if workspace.is_trial else FileSummaries(workspace, tables.FILE_ACTIVITY)
    )
    inputs = check_suite.CheckInputs(
        work=check_plan,
        source=files.source if files else FaultTolerantReader(workspace),
        listing=workspace.read(tables.WAREHOUSE_TABLES),
        catalog=workspace.read(tables.CATALOG),
        values=workspace.read(tables.SEGMENT_VALUES),
        results=history,
        as_of=as_of,
        summarised=partial(_compute_file_activity, files, targets) if files else None,
    )

    def reschedule_targets() -> None:
        checked_targets = check_suite.due_targets(targets, check_plan)
        latest_targets = workspace.read(tables.TARGETS)
        workspace.replace(
            tables.TARGETS,
            check_suite.advance_due_times(latest_targets, checked_targets, as_of),
        )

    results, existing_incidents, _ = run_concurrently(
        workspace.spark,
        lambda: check_suite.run_checks(inputs, suite),
        lambda: materialize(known_incidents(workspace, as_of)),
        lambda: workspace.redoable(reschedule_targets),
    )
    inputs.source.report("unreadable_checked_tables")
    return record_results(workspace, results, existing_incidents, as_of)


def extend_watch_list(workspace: Workspace) -> PendingChange[DataFrame]:
    """Add any missing mirrored tables to the stored watch list, and return it with an `is_new` flag."""
    warehouse_tables = workspace.read(tables.WAREHOUSE_TABLES)

    def update_watch_list() -> DataFrame:
        watch_list = inventory.extend_watch_list(
            workspace.read(tables.WATCH_LIST), warehouse_tables
        )
        workspace.replace(tables.WATCH_LIST, watch_list.drop("is_new"))
        return watch_list

    return workspace.redoable(update_watch_list)


def _count_daily_writes_per_file(
    files: FileSummaries, watched_tables: DataFrame, store: bool
) -> DataFrame:
    def count_writes(rows: DataFrame) -> DataFrame:
        return checks.count_daily_writes(rows.select(*_WATCHED_COLUMNS, SOURCE_FILE))

    return files.of(watched_tables, count_writes, lambda: _WATCHED_COLUMNS, store=store)


def _with_unread_file_count(
    freshness: DataFrame, reader: FaultTolerantReader
) -> DataFrame:
    return freshness.withColumn("unread_files", F.lit(len(reader.untraced_files)))


def record_freshness(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Evaluate the freshness of the watched tables and append the results to the freshness history.

    Only files added or modified since the last run are read, limited to watched tables if the export is partitioned by
    table. Stored summaries are used for the remaining files.

    Unreadable files are reported, and a table with an unreadable file or no readable rows is marked dead.
    `unread_files` counts unreadable files that cannot be attributed to a table and so could affect any result.
    """
    watched_tables = workspace.read(tables.WATCH_LIST).filter("active")
    files = FileSummaries(workspace, tables.FILE_WRITES)
    daily_writes = _count_daily_writes_per_file(files, watched_tables, store=True)
    freshness = _with_unread_file_count(
        materialize(
            checks.check_adaptive_freshness(daily_writes, watched_tables, as_of)
        ),
        files.source,
    )
    files.source.report("unreadable_watched_tables")
    workspace.append(
        tables.FRESHNESS_HISTORY,
        freshness.withColumn("checked_at", F.lit(as_of)),
        as_of,
    )
    return freshness


def get_current_freshness(workspace: Workspace, as_of: datetime) -> DataFrame:
    """Return each watched table's freshness at `as_of`, reusing stored results only if every table has one."""
    watched_tables = workspace.read(tables.WATCH_LIST).filter("active")
    if workspace.holds(tables.FRESHNESS_HISTORY):
        stored_results = workspace.read(tables.FRESHNESS_HISTORY, as_of).filter(
            F.col("checked_at") == as_of
        )
        if watched_tables.join(stored_results, TABLE_KEY, "left_anti").isEmpty():
            return stored_results.join(watched_tables, TABLE_KEY, "left_semi")
    if workspace.holds(tables.FILE_WRITES):
        files = FileSummaries(workspace, tables.FILE_WRITES)
        daily_writes = _count_daily_writes_per_file(files, watched_tables, store=False)
        return _with_unread_file_count(
            checks.check_adaptive_freshness(daily_writes, watched_tables, as_of),
            files.source,
        )

    def check_with_full_scan(rows: DataFrame) -> DataFrame:
        return checks.check_adaptive_freshness(
            checks.count_daily_writes(rows.select(*_WATCHED_COLUMNS)),
            watched_tables,
            as_of,
        )

    reader = FaultTolerantReader(workspace)
    return _with_unread_file_count(
        reader.compute(check_with_full_scan, lambda: _WATCHED_COLUMNS), reader
    )
