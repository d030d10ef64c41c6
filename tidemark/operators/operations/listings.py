"""Synchronize the registry and the trigger inventory with recorded cloud listings.

A sweep is a snapshot of a listing: all pages of one kind with the same fetch time. It is complete if every page was
fetched and parsed. Only a complete sweep proves that a resource was deleted, so an incomplete one deactivates nothing.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import json
from tidemark.operators.relational.timeline import Timeline
from tidemark.operators.relational.top import latest_per_key
from tidemark.session import materialize

MONITOR_NAME_PREFIX = "monitor-"

# Union of the item fields across all three listing kinds.
_ITEM_SCHEMA = (
    "struct<name string, platform string, instance_id string, state string, tags struct<Name string>, "
    "schedule string, time_zone string, uri string, topic string, relative_uri string, "
    "last_attempt_time string, status_code bigint>"
)


def parse_listing_pages(responses: DataFrame, *kinds: str) -> DataFrame:
    """Parse the listing pages of the given kinds. `items` is null if the request failed or the body cannot be parsed."""
    pages = json.with_parsed_json(
        responses.filter(F.col("kind").isin(*kinds)),
        F.expr("IF(http_status = 200, body, NULL)"),
    )
    items = json.value_at("doc", "items", f"array<{_ITEM_SCHEMA}>")
    return pages.select(
        "kind",
        "fetched_at",
        "response_id",
        F.col("subject").alias("region"),
        items.alias("items"),
    )


def summarize_sweeps(pages: DataFrame) -> DataFrame:
    """Return one row per sweep with its total and failed page counts."""
    counts = F.expr("count(*) AS pages"), F.expr(
        "count_if(items IS NULL) AS failed_pages"
    )
    return pages.groupBy("kind", "fetched_at").agg(*counts)


def _explode_items(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "kind",
        "fetched_at",
        "response_id",
        "region",
        "posexplode(items) AS (position, item)",
    )


def get_monitored_resources(
    registry: DataFrame, as_of: datetime, platform: str | None = None
) -> DataFrame:
    """Return the registry rows that are active for the run at `as_of`.

    Changes made by a run's own sync take effect from the next run, so a rerun covers the same resources.
    """
    is_active = F.when(F.col("changed_at") == as_of, F.col("was_active")).otherwise(
        F.col("active")
    )
    resources = registry.filter(is_active)
    return resources.filter(F.col("platform") == platform) if platform else resources


def get_current_machines(responses: DataFrame) -> DataFrame:
    """Return the machines in the latest instance sweep."""
    listings = responses.filter("kind = 'instance_listing'")
    latest_sweep = listings.filter(
        F.col("fetched_at") == listings.agg(F.max("fetched_at")).scalar()
    )
    items = _explode_items(parse_listing_pages(latest_sweep, "instance_listing"))
    return items.selectExpr("item.instance_id", "item.state", "item.tags.Name AS name")


def sync_registry(
    registry: DataFrame,
    pages: DataFrame,
    as_of: datetime,
    monitor_prefix: str = MONITOR_NAME_PREFIX,
) -> DataFrame:
    """Merge all run and instance sweeps into the registry and add each row's `change_type`.

    New services and jobs are inserted as active, except the monitor's own. New running machines are inserted as
    inactive hosts, to be enabled manually. A service or job is permanently deactivated once it is missing from a
    complete sweep after it was first listed. This is detected by comparing the number of complete sweeps that include
    it with the total number since then.
    """
    name_sql = "IF(kind = 'run_listing', item.name, coalesce(nullif(item.tags.Name, ''), item.instance_id))"
    platform_sql = "IF(kind = 'run_listing', item.platform, 'host')"
    listed_items = (
        _explode_items(pages)
        .filter("kind = 'run_listing' OR item.state = 'running'")
        .selectExpr("*", f"{name_sql} AS service_name", f"{platform_sql} AS platform")
        .filter("service_name != ''")
    )
    is_insertable = (F.col("kind") != "run_listing") | ~F.col(
        "service_name"
    ).startswith(monitor_prefix)
    first_seen = F.min(
        F.when(
            is_insertable,
            F.struct(
                "fetched_at", "response_id", "position", "kind", "platform", "region"
            ),
        )
    )
    per_sweep = listed_items.groupBy("service_name", "kind", "fetched_at").agg(
        first_seen.alias("first")
    )
    complete_sweeps = materialize(
        summarize_sweeps(pages).filter("kind = 'run_listing' AND failed_pages = 0")
    )
    by_service = per_sweep.join(
        complete_sweeps, ["kind", "fetched_at"], "left"
    ).groupBy("service_name")
    listing_stats = by_service.agg(
        F.expr("min(first) AS first"), F.expr("count(pages) AS times_named")
    )

    merged = registry.join(listing_stats, "service_name", "full").filter(
        "active IS NOT NULL OR first IS NOT NULL"
    )
    resources = merged.withColumns(
        {
            "platform": F.expr("coalesce(platform, first.platform)"),
            "region": F.expr("coalesce(region, first.region)"),
            "first_listed_at": F.expr(
                "IF(active IS NULL, first.fetched_at, first_listed_at)"
            ),
        }
    )
    with_sweep_counts = _with_complete_sweep_count(
        materialize(resources), complete_sweeps
    )
    is_missing = "coalesce(platform IN ('service', 'job'), false) AND coalesce(times_named, 0) < sweeps_since"
    is_active = F.expr(
        f"coalesce(active, first.kind = 'run_listing') AND NOT ({is_missing})"
    )
    with_status = with_sweep_counts.withColumn("_active", is_active)
    is_changed = ~F.col("_active").eqNullSafe(F.col("active"))
    updates = {
        "active": F.col("_active"),
        "changed_at": F.when(is_changed, as_of).otherwise(F.col("changed_at")),
        "was_active": F.when(is_changed, F.expr("coalesce(active, false)")).otherwise(
            F.col("was_active")
        ),
        "change_type": F.when(F.col("active").isNull(), "added")
        .when(is_changed, "deactivated")
        .otherwise("kept"),
    }
    return with_status.withColumns(updates).select(*registry.columns, "change_type")


def _with_complete_sweep_count(
    resources: DataFrame, complete_sweeps: DataFrame
) -> DataFrame:
    """Add `sweeps_since`: the number of complete sweeps at or after `first_listed_at`, or the total if that is null."""
    start_times = resources.selectExpr(
        "'run_listing' AS kind", "first_listed_at AS _since", "0 AS is_sweep"
    ).distinct()
    events = start_times.unionByName(
        complete_sweeps.selectExpr("kind", "fetched_at AS _since", "1 AS is_sweep")
    )
    reverse_timeline = Timeline.of(
        events, ["kind"], [F.desc("_since"), F.desc("is_sweep")]
    )
    counts = reverse_timeline.running(sums={"sweeps_since": "is_sweep"}).rows.filter(
        "is_sweep = 0"
    )
    return resources.join(counts, F.expr("first_listed_at <=> _since"))


def _parse_iso_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 string column as a timestamp, assuming UTC if it has no offset."""
    return F.expr(
        f"coalesce(try_cast(concat({col_name}, 'Z') AS timestamp), try_cast({col_name} AS timestamp))"
    )


def sync_triggers(
    pages: DataFrame, stored_triggers: DataFrame | None = None
) -> DataFrame:
    """Return the latest record for each trigger, with its target, last attempt status and whether it still exists."""
    items = (
        _explode_items(pages)
        .filter("item.name IS NOT NULL")
        .selectExpr(
            "*",
            r"nullif(regexp_extract(item.uri, r'/jobs/([^/:]+):run\z'), '') AS job_name",
        )
    )
    triggers = items.select(
        F.expr("item.name AS scheduler_name"),
        "region",
        F.expr("item.schedule AS cron"),
        F.expr("nullif(item.time_zone, '') AS time_zone"),
        "item.state",
        F.expr(
            """CASE WHEN job_name IS NOT NULL THEN 'job' WHEN item.uri != '' THEN 'http'
                    WHEN item.topic != '' THEN 'pubsub'
                    WHEN item.relative_uri != '' THEN 'app_engine' END AS target_type"""
        ),
        F.expr(
            """CASE WHEN item.uri != '' THEN job_name
                    WHEN item.topic != '' THEN substring_index(item.topic, '/', -1) END AS target_name"""
        ),
        _parse_iso_timestamp("item.last_attempt_time").alias("last_attempt_at"),
        F.expr(
            """CASE WHEN coalesce(item.last_attempt_time, '') = '' THEN 'never run'
                    WHEN coalesce(item.status_code, 0) = 0 THEN 'ok'
                    ELSE concat('error (code ', item.status_code, ')') END AS last_attempt_status"""
        ),
        F.expr("fetched_at AS checked_at"),
        "response_id",
        "position",
    )
    if stored_triggers is not None:
        triggers = triggers.unionByName(stored_triggers, allowMissingColumns=True)
    latest_triggers = latest_per_key(
        triggers, ["scheduler_name"], ["checked_at", "response_id", "position"]
    )
    last_complete_sweep_at = (
        summarize_sweeps(pages)
        .filter("failed_pages = 0")
        .agg(F.max("fetched_at"))
        .scalar()
    )
    is_active = F.coalesce(F.col("checked_at") >= last_complete_sweep_at, F.lit(True))
    if stored_triggers is not None:
        is_active = is_active & F.expr("coalesce(active, true)")
    return latest_triggers.withColumn("active", is_active).drop(
        "response_id", "position"
    )
