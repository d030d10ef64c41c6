"""Jobs that describe and classify views and trace their lineage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.functions.names import TABLE_KEY
from tidemark.operators.warehouse import catalog, views
from tidemark.plans.catalog.steps import store_catalog
from tidemark.plans.checks.steps import run_table_freshness_check
from tidemark.plans.views.steps import view_facts
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _parse_view_statements(workspace: Workspace) -> DataFrame:
    current_views_df = views.current_views(workspace.read(tables.VIEW_DEFINITIONS))
    return materialize(views.read_statements(current_views_df).drop("relationships"))


def describe_views(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each view's grain, scope, join keys and deduplication requirement from its SQL."""
    workspace = Workspace(spark, input_dir, output_dir)
    return views.describe_views(
        _parse_view_statements(workspace), workspace.read(tables.WAREHOUSE_TABLES)
    )


def view_classification_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify warehouse views from their SQL, merge them into the catalog, and reselect authoritative tables.

    A listed view with columns and a definition is `classified`: its catalog entry gets the statement's grain, scope,
    deduplication requirement and join keys for each source. It stores no rows to check, so its monitor targets are
    removed. Other views are left unchanged and reported as `pinned` (set manually), `skipped` or `no_definition`.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        view_metadata_df = view_facts(workspace)

        def classify_views() -> DataFrame:
            catalog_df = workspace.read(tables.CATALOG)
            targets_df = workspace.read(tables.TARGETS)
            report_df = views.classification(view_metadata_df, catalog_df)
            remaining_targets_df = targets_df.join(
                report_df.filter("outcome = 'classified'"), TABLE_KEY, "left_anti"
            )
            run_concurrently(
                spark,
                lambda: store_catalog(
                    workspace,
                    materialize(catalog.merge_views(catalog_df, view_metadata_df)),
                ),
                lambda: workspace.replace(tables.TARGETS, remaining_targets_df),
            )
            return report_df

        change = workspace.redoable(classify_views)
    return change.result


def view_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute and store the full upstream lineage of each view, flagging stale or missing tables.

    Listed views without a usable definition are reported.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        tables_df = workspace.read(tables.WAREHOUSE_TABLES)
        statements_df, freshness_df = run_concurrently(
            spark,
            lambda: _parse_view_statements(workspace),
            lambda: materialize(run_table_freshness_check(workspace, as_of)),
        )
        views_df = tables_df.filter("endswith(engine, 'View')").select(
            *TABLE_KEY, "engine"
        )
        workspace.report(
            "views_without_definition",
            views_df.join(statements_df, TABLE_KEY, "left_anti"),
        )
        return workspace.replace(
            tables.VIEW_LINEAGE, views.lineage(statements_df, tables_df, freshness_df)
        )
