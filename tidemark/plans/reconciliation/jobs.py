"""Jobs for reconciliation runs, row-level comparisons, and rule proposal and promotion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.functions.names import TABLE_KEY
from tidemark.operators.warehouse import (
    inventory,
    profiles,
    reconcile,
    relationships,
    reports,
    rules,
)
from tidemark.operators.warehouse.segments import filter_active_segments
from tidemark.plans.reconciliation import steps
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def _read_reconciliation_inputs(
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    enabled_rules = reconcile.live_rules(workspace.read(tables.RULES))
    return (
        enabled_rules,
        workspace.read(tables.MIRROR_ROWS),
        workspace.read(tables.CATALOG),
    )


def reconciliation_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compare deduplicated totals for every enabled rule, store the results and promote stable rules."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        rule_run = steps.run_rules(workspace, as_of)
    result_columns = (
        "total_a",
        "total_b",
        "diff_pct",
        "verdict",
        "status AS rule_status",
        "stable_runs",
    )
    return rule_run.result.selectExpr(*TABLE_KEY, "rule_id", *result_columns)


def reconcile_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that a table's segments sum to its total, to detect rows not assigned to any segment."""
    return reconcile.reconcile_segments(
        *_read_reconciliation_inputs(Workspace(spark, input_dir, output_dir))
    )


def reconcile_references(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity between mirrored tables by counting orphan keys."""
    return reconcile.reconcile_references(
        *_read_reconciliation_inputs(Workspace(spark, input_dir, output_dir))
    )


def relationship_discovery_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer foreign key relationships from key values, count orphan keys, and add a rule for each relationship.

    New relationships are added to the child table's catalog entry, unless that entry has been manually pinned.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        rows = workspace.read(tables.MIRROR_ROWS)
        catalog = workspace.read(tables.CATALOG)
        candidate_tables = profiles.filter_profilable_tables(
            inventory.build_table_inventory(workspace.read(tables.WAREHOUSE_TABLES))
        )
        candidate_tables = candidate_tables.selectExpr(
            "*", "true AS may_refer"
        ).withColumn("key_column", relationships.leading_key())
        links = materialize(
            relationships.with_is_new(
                relationships.find_links(rows, candidate_tables), catalog
            )
        )
        proposals = rules.as_rules(
            rules.referential_proposals(links.selectExpr("*", "'unknown' AS concept"))
        )

        def compute_link_metrics() -> DataFrame:
            integrity_results = reconcile.reconcile_references(proposals, rows, catalog)
            orphan_counts = integrity_results.selectExpr(
                *TABLE_KEY, "table_b AS to_table", "orphan_keys"
            )
            metric_columns = "child_rows", "matched_rows", "orphan_keys", "is_new"
            return links.join(orphan_counts, [*TABLE_KEY, "to_table"]).select(
                *relationships.LINK, *metric_columns
            )

        def update_catalog() -> None:
            latest_catalog = workspace.read(tables.CATALOG)
            flagged_links = relationships.with_is_new(
                links.drop("is_new"), latest_catalog
            )
            workspace.replace(
                tables.CATALOG,
                relationships.add_to_catalog(latest_catalog, flagged_links),
            )

        link_metrics, _, _ = run_concurrently(
            spark,
            lambda: workspace.replace(tables.MEASURED_LINKS, compute_link_metrics()),
            lambda: workspace.redoable(update_catalog),
            lambda: workspace.append(
                tables.RULES,
                rules.missing_from(workspace.read(tables.RULES), proposals),
            ),
        )
    return link_metrics


def propose_rules(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add and return observation-mode rules derived from tracked segments, relationships and table aliases."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        active_segments = filter_active_segments(workspace.read(tables.TARGETS))
        proposals = rules.propose_rules(
            workspace.read(tables.CATALOG),
            active_segments,
            workspace.read(tables.RULES),
        )
        workspace.append(tables.RULES, rules.as_rules(proposals))
    return proposals


def cross_source_pairs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pair tables that share a concept and a measure, and add an observation-mode rule for each pair without one."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        catalog = workspace.read(tables.CATALOG)
        pairs = materialize(rules.cross_source_pairs(catalog))
        proposals = rules.pair_proposals(pairs, catalog, workspace.read(tables.RULES))
        workspace.append(tables.RULES, rules.as_rules(proposals))
    return pairs


def rule_promotion_replay(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the result history to determine which rules qualified for promotion to alerting, and when."""
    return rules.replay_promotion(
        Workspace(spark, input_dir, output_dir).read(tables.CHECK_RESULTS)
    )


def reconciliation_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every reconciliation rule with its latest result, both totals and their difference."""
    workspace = Workspace(spark, input_dir, output_dir)
    return reports.reconciliation_report(
        workspace.read(tables.RULES), workspace.read(tables.CHECK_RESULTS)
    )
