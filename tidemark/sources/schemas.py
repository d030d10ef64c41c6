"""Explicit schemas for the exports. They avoid a schema inference pass and make type changes fail on read."""

LOG_ENTRIES = """
    log_id bigint, ts timestamp, received_at timestamp, kind string, service_name string, severity string,
    trace string, labels map<string, string>, text_payload string, json_payload string,
    http_request struct<method string, url string, status int, latency string>
"""

METRIC_POINTS = """
    series_id bigint, resource_name string, metric string, response_class string, ts timestamp, metric_value double
"""

JOB_EXECUTIONS = """
    execution_name string, job_name string, create_time timestamp, start_time timestamp, completion_time timestamp,
    failed_count int, cancelled_count int
"""

SERVICE_REGISTRY = """
    service_name string, platform string, region string, active boolean, instance_id string, timeout_seconds int,
    schedules array<struct<scheduler_name string, cron string, time_zone string, state string, active boolean>>,
    budgets array<struct<
        resource_name string, monthly_budget_usd decimal(10, 2), warn_threshold_pct int, critical_threshold_pct int,
        active boolean
    >>
"""

SERVICE_HEALTH = """
    service_name string, collected_at timestamp, platform string, region string,
    request_count bigint, error_count bigint, error_rate_pct decimal(6, 3),
    p50_latency_ms decimal(10, 2), p95_latency_ms decimal(10, 2), p99_latency_ms decimal(10, 2),
    instance_count int, error_log_count int,
    bad_endpoints array<struct<path string, requests bigint, errors bigint, error_rate_pct double>>,
    job_status string, job_exit_code int, job_duration_ms bigint, job_last_execution_at timestamp,
    cpu_pct decimal(6, 3), memory_pct decimal(6, 3), disk_pct decimal(6, 3), instance_id string, instance_state string
"""

ALERT_QUEUE = """
    alert_id string, alert_type string, severity string, service_name string, provider string, message string,
    context_json string, fired_at timestamp, acknowledged_at timestamp, ack_by string
"""

BILLING_EXPORT = """
    cost_source string, service struct<description string>, usage struct<amount double, unit string>,
    usage_start_time timestamp, export_time timestamp, cost decimal(18, 6), currency string,
    currency_conversion_rate decimal(18, 6)
"""

API_RESPONSES = """
    response_id bigint, kind string, subject string, fetched_at timestamp, report_day date, http_status int,
    body string
"""

WAREHOUSE_TABLES = """
    database_name string, table_name string, engine string, sorting_key string, total_rows bigint,
    storage_modified_at timestamp, column_list array<struct<column_name string, column_type string>>
"""

TABLE_CATALOG = """
    database_name string, table_name string, concept string, scope string, source_type string, summary string,
    authoritative boolean, authority_confidence decimal(4, 3), use_instead string,
    requires_dedup boolean, dedup_method string, dedup_key array<string>, version_col string, delete_col string,
    variables array<struct<column_name string, role string>>,
    relationships array<struct<to_table string, on_column string>>,
    conflict_type string, review_status string, review_reason string, is_static boolean, event_date_column string,
    structure_hash string, classifier_version string, updated_by string, retired boolean,
    target_status string, monitor_frequency_weeks int, expected_cadence_weeks double, next_due_at timestamp,
    segment_targets array<struct<variable string, status string>>,
    segment_values array<struct<
        variable string, segment_value string, lifecycle string, first_seen timestamp, last_seen timestamp,
        cadence_weeks double
    >>,
    recon_rules array<struct<
        rule_id string, metric string, measure_a string, table_b string, measure_b string, dimension string,
        tolerance_pct double, direction string, status string, stable_runs int
    >>,
    watch struct<cadence_minutes int, active boolean, auto_discovered boolean>
"""

CHECK_RESULTS = """
    result_id bigint, run_ts timestamp, database_name string, table_name string, variable string, check_type string,
    status string, observed string, rule_id string
"""

VIEW_DEFINITIONS = """
    definition_id bigint, database_name string, table_name string, defined_at timestamp, create_query string
"""

ANNOTATION_ADDENDA = """
    addendum_id bigint, database_name string, table_name string, written_at timestamp,
    relationships array<struct<to_table string, on_column string, purpose string>>, quirks array<string>
"""

# An annotation's free-text table description, as stored in the catalog.
DESCRIPTION = """struct<
    what_it_is string, purpose string, key_facts array<string>, when_to_use string, when_not_to_use string,
    computable_metrics array<string>, not_computable array<string>
>"""

# Schemas for streaming job tables that are read before their first write.
HOURLY_COUNTS = """
    service_name string, window_start timestamp, request_count bigint, error_count bigint, error_rate_pct double,
    error_log_count bigint
"""

ERROR_BURSTS = """
    service_name string, started_at timestamp, ended_at timestamp, line_count bigint, first_message string,
    first_log_id bigint
"""

EMITTED_ALERTS = "alert_type string, service_name string, fired_at timestamp, severity string, bucket int"

INCIDENT_EVENTS = """
    result_id bigint, event_type string, event_at timestamp, opened_result_id bigint, database_name string,
    table_name string, variable string, check_type string, severity string, opened_at timestamp, bucket int
"""

SEGMENT_ACTIVITY = """
    database_name string, table_name string, variable string, segment_value string, last_event timestamp,
    last_sync timestamp
"""

FILE_ACTIVITY = f"""
    file string, file_size bigint, file_modification_time timestamp, settings_hash bigint, {SEGMENT_ACTIVITY}
"""

FILE_WRITES = """
    file string, file_size bigint, file_modification_time timestamp, database_name string, table_name string, day date,
    newest timestamp, written bigint
"""
