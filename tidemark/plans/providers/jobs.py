"""Jobs that derive provider health from recorded polls and inventories from recorded resource listings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.clock import DEFAULT_AS_OF
from tidemark.operators.operations import providers
from tidemark.plans.providers import steps
from tidemark.sources import tables
from tidemark.sources.workspace import Workspace


def status_page_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each recorded status page into one provider status with its affected components."""
    return providers.parse_status_pages(
        Workspace(spark, input_dir, output_dir).read(tables.API_RESPONSES)
    )


def incident_feed_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each recorded incident feed into one provider status with its affected products."""
    return providers.parse_incident_feeds(
        Workspace(spark, input_dir, output_dir).read(tables.API_RESPONSES)
    )


def account_probe_health(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Determine from each recorded probe whether the vendor account has a valid API key and remaining credit."""
    return providers.parse_account_probes(
        Workspace(spark, input_dir, output_dir).read(tables.API_RESPONSES)
    )


def provider_poll_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add all recorded polls to the provider status history, and return each provider's current state."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        steps.poll_providers(workspace)
    return steps.provider_board(workspace)


def registry_sync(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Add newly listed services, jobs and hosts to the registry, and deactivate those no longer listed."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        registry_change = steps.sync_registry(workspace, as_of)
    return registry_change.result.select(
        "service_name", "platform", "region", "active", "change_type"
    )


def schedule_inventory(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every listed scheduler trigger with its target, last outcome and whether it still exists."""
    with Workspace(spark, input_dir, output_dir) as workspace:
        triggers_change = steps.sync_triggers(workspace)
    return triggers_change.result
