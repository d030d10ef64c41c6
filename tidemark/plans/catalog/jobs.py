"""Weekly discovery and daily review resolver jobs, standalone jobs for their individual steps, and catalog reports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.functions.names import TABLE_KEY
from tidemark.operators.warehouse import (
    annotations,
    catalog,
    concepts,
    inference,
    inventory,
    joins,
)
from tidemark.plans.catalog import discovery, steps
from tidemark.session import run_concurrently, materialize
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace

_DISCOVERY_COLUMNS = (
    "concept",
    "scope",
    "source_type",
    "authority_confidence",
    "is_static",
    "requires_dedup",
    "event_date_column",
    "structure_hash",
    "classifier_version",
    "review_status",
    "conflict_type",
    "authoritative",
    "use_instead",
    "updated_by",
    "retired",
)
_RESOLVER_COLUMNS = (
    "outcome",
    "source_type",
    "concept",
    "requires_dedup",
    "dedup_method",
    "concat_ws(',', dedup_key) AS dedup_key",
    "authority_confidence",
    "review_status",
    "review_reason",
    "conflict_type",
    "updated_by",
    "authoritative",
    "use_instead",
)
_EDITABLE_COLUMNS = (
    "review_status",
    "review_reason",
    "conflict_type",
    "is_static",
    "event_date_column",
    "updated_by",
)
_LISTING_COLUMNS = (
    "concept",
    "source_type",
    "authoritative",
    "use_instead",
    "authority_confidence",
    "review_status",
    "conflict_type",
)


def _load_inventory(workspace: Workspace) -> DataFrame:
    return inventory.build_table_inventory(workspace.read(tables.WAREHOUSE_TABLES))


def catalog_discovery_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    databases: Sequence[str] = (),
    infer_missing: bool = False,
    with_addenda: bool = False,
    with_views: bool = False,
) -> DataFrame:
    """Run weekly discovery: profile new and changed tables, merge their annotations and elect authoritative tables.

    The same run updates their monitor targets, expected segment values and reconciliation rules. If `databases` is
    set, only those databases are scanned and no table is retired. With `infer_missing`, tables without a valid recorded
    annotation are classified as in `infer_table_annotations`. `with_addenda` also stores the quirks and joins shown by
    `catalog_details`, and `with_views` stores the metadata that `view_classification_run` extracts from view SQL.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = discovery.discover(
            workspace, as_of, databases, infer_missing, with_addenda, with_views
        )
    return entries.result.select(*TABLE_KEY, *_DISCOVERY_COLUMNS)


def review_resolver_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily resolver: resolve entries under review with recorded third opinions, then rerun authority election."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = steps.resolve_reviews(workspace)
    return entries.result.selectExpr(*TABLE_KEY, *_RESOLVER_COLUMNS)


def apply_overrides(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manual overrides to the catalog and its targets, and protect the edited rows from automatic updates."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = steps.apply_overrides(workspace)
    return entries.result.select(*TABLE_KEY, *_EDITABLE_COLUMNS, "edits")


def table_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the warehouse's tables and views, excluding system, staging and backup objects."""
    return _load_inventory(Workspace(spark, input_dir, output_dir)).selectExpr(
        *TABLE_KEY,
        "engine",
        "sorting_key",
        "total_rows",
        "is_view",
        "size(column_list) AS column_count",
    )


def schema_fingerprint(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Hash each table's column names and types. Tables with the same schema have the same hash."""
    current_tables = _load_inventory(Workspace(spark, input_dir, output_dir))
    return current_tables.select(
        *TABLE_KEY, inventory.schema_hash().alias("structure_hash")
    )


def catalog_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label tables as new, changed, unchanged or dropped so that classification can run incrementally."""
    workspace = Workspace(spark, input_dir, output_dir)
    return inventory.detect_catalog_changes(
        _load_inventory(workspace), workspace.read(tables.CATALOG)
    )


def validate_annotations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and validate model-generated annotations, storing the valid ones and quarantining the rest."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        validation_results = steps.judge_annotations(workspace)
        steps.store_annotations(workspace, validation_results)
    return validation_results.select(
        "response_id", "subject", "reason", "answer.dedup_method"
    )


def annotation_agreement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each table's source type and flag annotations that have low confidence or conflict with a second opinion."""
    workspace = Workspace(spark, input_dir, output_dir)
    valid_annotations = annotations.valid_annotations(
        steps.judge_annotations(workspace)
    )
    resolved = annotations.settle_annotations(
        _load_inventory(workspace), valid_annotations
    )
    return resolved.select(
        *TABLE_KEY,
        "annotation.response_id",
        "source_type",
        "by_name",
        "agreed",
        "review_status",
    )


def infer_table_annotations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Infer each table's concept, key, cadence and column roles from its schema, its rows and similar catalog entries.

    The `annotation` column holds the same result as JSON in the model response format, so discovery can merge it.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    inferred = steps.infer_annotations(workspace, _load_inventory(workspace), as_of)
    return inferred.withColumn("annotation", inference.annotation_body()).selectExpr(
        *TABLE_KEY,
        "concept",
        "source_type",
        "concat_ws(',', business_key) AS business_key",
        "key_proved",
        "scope",
        catalog.RELATIONSHIPS_AS_TEXT,
        "requires_dedup",
        "event_date_column",
        "is_static",
        "expected_cadence_weeks",
        f"concat_ws(',', {inference.columns_in_role('segment')}) AS segments",
        f"concat_ws(',', {inference.columns_in_role('measure')}) AS measures",
        "first_concept",
        "second_concept",
        "third_concept",
        "confidence",
        "review_status",
        "annotation",
    )


def elect_authority(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Elect one authoritative table per concept, scope and source type, and point the others to it."""
    elected = catalog.elect_authority(
        Workspace(spark, input_dir, output_dir).read(tables.CATALOG)
    )
    return elected.select(
        *TABLE_KEY, "authoritative", "use_instead", "conflict_type", "review_status"
    )


def resolve_alias_chains(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each catalog entry's alias chain to the table to query, reporting cycles and dangling references."""
    return catalog.resolve_aliases(
        Workspace(spark, input_dir, output_dir).read(tables.CATALOG)
    )


def review_queue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the catalog entries that need manual review, in priority order, with the reason for each."""
    queue = catalog.review_queue(
        Workspace(spark, input_dir, output_dir).read(tables.CATALOG)
    )
    return queue.select(
        *TABLE_KEY,
        "queue_no",
        "authority_confidence",
        "review_status",
        "conflict_type",
        "review_reason",
    )


def catalog_listing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the catalog in display order, with each entry's review queue position, if any."""
    entries = (
        Workspace(spark, input_dir, output_dir)
        .read(tables.CATALOG)
        .select(*TABLE_KEY, *_LISTING_COLUMNS, "retired")
    )
    listing, queue = run_concurrently(
        spark,
        lambda: catalog.reading_order(entries),
        lambda: catalog.review_queue(entries),
    )
    listing_with_queue = listing.join(
        queue.select(*TABLE_KEY, "queue_no"), TABLE_KEY, "left"
    )
    return listing_with_queue.select(
        *TABLE_KEY, "list_no", "queue_no", *_LISTING_COLUMNS
    )


def catalog_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return user-facing documentation for each table: its grain, usage guidance, quirks and joins.

    This runs discovery and also stores the latest description and addendum for every table, including unchanged ones.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        entries = discovery.discover(workspace, as_of, with_addenda=True)
    return catalog.details(entries.result)


def declared_joins_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Store the joins and quirks declared in annotations, and check each join for row loss and fan-out.

    This runs the same discovery as `catalog_details`, which creates a referential integrity rule for every join. Both
    sides of each join are then deduplicated using the catalog settings from before the run.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        previous_catalog = workspace.read(tables.CATALOG)
        previous_rules = workspace.read(tables.RULES)
        entries = discovery.discover(workspace, as_of, with_addenda=True)
    with workspace:
        declared_joins = materialize(
            joins.get_declared_joins(entries.result, previous_rules)
        )
        rows = workspace.read(tables.MIRROR_ROWS)
        warehouse_tables = workspace.read(tables.WAREHOUSE_TABLES)
        return workspace.replace(
            tables.MEASURED_JOINS,
            joins.validate_joins(
                declared_joins, rows, warehouse_tables, previous_catalog
            ),
        )


def concept_resolution_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    measure: str = "net_sales",
) -> DataFrame:
    """Resolve each business concept to its authoritative table and return daily row counts and sums of `measure`.

    The underlying deduplicated rows are stored. A concept is unresolved if it has no authoritative table, more than
    one, or one in conflict or under review; its candidate tables are stored instead. The catalog is not modified.
    """
    with Workspace(spark, input_dir, output_dir) as workspace:
        elected = materialize(catalog.elect_authority(workspace.read(tables.CATALOG)))
        groups = materialize(concepts.resolve_concept_groups(elected))
        rows = workspace.read(tables.MIRROR_ROWS)
        current_rows, _ = run_concurrently(
            spark,
            lambda: workspace.replace(
                tables.CONCEPT_ROWS, concepts.current_rows(groups, rows, elected)
            ),
            lambda: workspace.replace(
                tables.REJECTED_CONCEPTS,
                concepts.list_unresolved_group_options(groups, elected),
            ),
        )
    return concepts.aggregate_daily_totals(groups, current_rows, measure)


def catalog_integrity_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit authoritative tables, aliases, dedup keys and joins against the live warehouse, without fixing any issues."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        findings = catalog.audit(
            workspace.read(tables.CATALOG), workspace.read(tables.WAREHOUSE_TABLES)
        )
        return workspace.replace(tables.CATALOG_FINDINGS, findings)
