"""Service log analysis: failing endpoints, failure reasons, and errors not attributable to any request.

Operators take `lines`, the raw service log lines of one time window as returned by `get_recent_service_lines`. To
match log lines to the requests in flight at the time, both are unioned and scanned in time order. This is linear in
the number of lines regardless of request duration or concurrency, whereas a join on time buckets produces every pair
within a bucket.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import contains_any, null_if_empty, strip
from tidemark.functions.values import percent
from tidemark.operators.operations.logs import (
    IS_APP_ERROR,
    IS_APP_LINE,
    IS_REQUEST,
    IS_SERVER_ERROR,
    filter_app_errors,
    normalize_endpoint,
    parse_latency_seconds,
    filter_service_lines,
    with_message,
)
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.timeline import Timeline, with_rank, sessionize
from tidemark.operators.relational.top import latest_per_key, top_n_per_key
from tidemark.session import materialize

MAX_WINDOW_HOURS = 168
DEFAULT_TIMEOUT_SECONDS = 300
TIMEOUT_MARGIN_SECONDS = 5
BURST_GAP = timedelta(seconds=2)
CONTEXT_LINES = 30
HEADLINE_MIN_LENGTH = 21

# Keywords indicating that a log line explains a failure. Strong keywords take precedence.
STRONG_ERROR_KEYWORDS = (
    "can't",
    "cannot",
    "unable",
    "refused",
    "denied",
    "timed out",
    "failed",
    "unreachable",
)
ERROR_KEYWORDS = (
    "can't",
    "cannot",
    "unable",
    "refused",
    "denied",
    "timed out",
    "failed",
    "timeout",
    "exception",
    "error",
    "invalid",
)

ENDPOINT_KEY = ["service_name", "endpoint"]
_TRACE_KEY = ["trace", "service_name"]
_HAS_TRACE = "trace != ''"
_IS_EXPLICIT_TIMEOUT = (
    "(http_request.status = 504 OR contains(message, 'maximum request timeout'))"
)


def get_recent_service_lines(
    entries: DataFrame, as_of: datetime, hours: int = MAX_WINDOW_HOURS
) -> DataFrame:
    """Return the service log lines from the last `hours`, clamped to between one hour and one week."""
    return filter_service_lines(
        entries, as_of - timedelta(hours=min(max(hours, 1), MAX_WINDOW_HOURS))
    )


def _newest_first() -> list[Column]:
    return [F.desc("ts"), F.desc("log_id")]


def _request_end(latency_s: Column) -> Column:
    """Return the end of a request's log window in epoch microseconds: one second after its response."""
    max_latency_s = F.lit(1e12)
    clamped_latency_s = F.greatest(F.least(latency_s, max_latency_s), -max_latency_s)
    return (
        F.unix_micros("ts") + F.rint(clamped_latency_s * 1e6).cast("long") + 1_000_000
    )


def find_silent_failures(lines: DataFrame) -> DataFrame:
    """Return one row per trace where the application logged an error but no request failed."""
    errors = (
        filter_app_errors(lines.filter(_HAS_TRACE))
        .distinct()
        .groupBy(*_TRACE_KEY)
        .agg(
            F.expr("count(*) AS error_lines"),
            F.expr("max(struct(ts, log_id, message)) AS newest"),
        )
    )
    requests = (
        lines.filter(f"{IS_REQUEST} AND {_HAS_TRACE}")
        .groupBy(*_TRACE_KEY)
        .agg(
            F.expr("min(struct(ts, log_id, http_request.url)).url AS url"),
            F.expr(f"bool_or({IS_SERVER_ERROR}) AS failed"),
        )
    )
    return errors.join(requests.filter("NOT failed"), _TRACE_KEY).select(
        "service_name",
        "trace",
        normalize_endpoint("url").alias("endpoint"),
        "error_lines",
        "newest.log_id",
        "newest.message",
    )


def find_background_errors(lines: DataFrame) -> DataFrame:
    """Return application errors that match no request trace and were not logged during a failed request."""
    # Most errors have no trace. Give each of those a unique join key to avoid skewing them into a single task.
    join_key = F.expr(
        f"IF({_HAS_TRACE}, concat('trace ', trace), concat('line ', log_id))"
    )
    request_keys = (
        lines.filter(f"{IS_REQUEST} AND {_HAS_TRACE}")
        .select(join_key.alias("link"), "service_name")
        .distinct()
    )
    errors = (
        filter_app_errors(lines).withColumn("link", join_key).drop("trace").distinct()
    )
    unmatched_errors = join_skewed_lookup(
        errors, request_keys, request_keys.columns, "left_anti"
    ).drop("link")
    latest_end = F.max(_request_end(parse_latency_seconds())).alias("ends_at")
    failed_requests = (
        lines.filter(IS_SERVER_ERROR).groupBy("service_name", "ts").agg(latest_end)
    )
    events = unmatched_errors.unionByName(failed_requests, allowMissingColumns=True)
    # Requests have a null log_id here, so they sort before log lines with the same timestamp.
    timeline = Timeline.of(
        events,
        ["service_name"],
        ["ts", "log_id"],
        lines.filter(f"{IS_APP_ERROR} OR {IS_SERVER_ERROR}"),
    )
    cumulative = timeline.running(maxima={"failing_until": "ends_at"}).rows
    background = cumulative.filter(
        "log_id IS NOT NULL AND (failing_until IS NULL OR failing_until < unix_micros(ts))"
    )
    return background.select("log_id", "service_name", "ts", "message")


def with_burst_numbers(errors: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Add `burst_no` by sessionizing each service's error lines with the given inactivity `gap`."""
    return sessionize(errors, ["service_name"], ["ts", "log_id"], "ts", gap, "burst_no")


def merge_error_bursts(errors: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Merge a service's error lines into numbered bursts, so that a long traceback counts as one event."""
    return (
        with_burst_numbers(errors, gap)
        .groupBy("service_name", "burst_no")
        .agg(
            F.expr("min(ts) AS started_at"),
            F.expr("max(ts) AS ended_at"),
            F.expr("count(*) AS line_count"),
            F.expr(
                r"array_join(sort_array(collect_list(struct(ts, log_id, message))).message, '\n') AS burst_text"
            ),
        )
    )


def summarize_error_bursts(
    errors: DataFrame, gap: timedelta = BURST_GAP, max_examples: int = 5
) -> DataFrame:
    """Return `merge_error_bursts` with an `is_example` flag.

    The flag marks the first occurrence of each of a service's first `max_examples` distinct burst texts.
    """
    bursts = materialize(merge_error_bursts(errors, gap))
    first_per_text = bursts.groupBy("service_name", F.sha2("burst_text", 256)).agg(
        F.expr("min(burst_no) AS burst_no")
    )
    examples = top_n_per_key(
        first_per_text.select("service_name", "burst_no"),
        ["service_name"],
        ["burst_no"],
        max_examples,
    )
    return bursts.join(examples, ["service_name", "burst_no"], "left").selectExpr(
        *bursts.columns, "rank_no IS NOT NULL AS is_example"
    )


def _extract_requests(lines: DataFrame) -> DataFrame:
    """Extract requests without deduplicating. Failure details are populated for server errors only."""
    return with_message(lines.filter(IS_REQUEST)).select(
        "log_id",
        "service_name",
        "ts",
        "http_request.status",
        normalize_endpoint("http_request.url").alias("endpoint"),
        F.expr(f"{IS_SERVER_ERROR} AS is_error"),
        F.expr(f"{IS_SERVER_ERROR} AND {_IS_EXPLICIT_TIMEOUT} AS says_timeout"),
        F.expr(f"IF({IS_SERVER_ERROR}, trace, NULL) AS trace"),
        F.expr(f"IF({IS_SERVER_ERROR}, message, NULL) AS message"),
        F.when(F.expr(IS_SERVER_ERROR), parse_latency_seconds()).alias("latency_s"),
    )


def _with_timeout_flag(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Add `is_timeout`. A timed-out request often appears as a plain 500 with a latency close to the timeout."""
    timeouts = registry.filter("timeout_seconds != 0").select(
        "service_name", "timeout_seconds"
    )
    latency_threshold = f"coalesce(bigint(timeout_seconds), {DEFAULT_TIMEOUT_SECONDS}) - {TIMEOUT_MARGIN_SECONDS}"
    is_timeout = (
        f"is_error AND (says_timeout OR latency_s >= {latency_threshold}) AS is_timeout"
    )
    return requests.join(timeouts, "service_name", "left").selectExpr(
        *requests.columns, is_timeout
    )


def count_endpoint_requests(
    lines: DataFrame, registry: DataFrame, silent_failures: DataFrame
) -> DataFrame:
    """Count requests, server errors, timeouts and silent failures per endpoint.

    `failures` includes silent failures but excludes timeouts, which are enforced by the platform.
    """
    # Timeouts are whole seconds, so requests can be pre-aggregated by floored latency before the registry join.
    group_cols = [*ENDPOINT_KEY, "is_error", "says_timeout", "latency_s"]
    requests = (
        _extract_requests(lines)
        .withColumn("latency_s", F.floor("latency_s"))
        .select("log_id", *group_cols)
        .distinct()
    )
    partials = _with_timeout_flag(requests.groupBy(*group_cols).count(), registry)
    counts = (
        partials.unionByName(
            silent_failures.select(*ENDPOINT_KEY), allowMissingColumns=True
        )
        .groupBy(*ENDPOINT_KEY)
        .agg(
            F.expr("sum(count) AS requests"),
            F.expr("sum(IF(is_error, count, 0)) AS errors"),
            F.expr("sum(IF(is_timeout, count, 0)) AS timeouts"),
            F.expr("count_if(count IS NULL) AS logged_errors"),
        )
    )
    return counts.selectExpr("*", "errors - timeouts + logged_errors AS failures")


def rank_endpoints_by_failures(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each endpoint's request counts, failure rate and rank within its service, most failures first."""
    counts = materialize(
        count_endpoint_requests(lines, registry, find_silent_failures(lines))
    )
    order_by = [F.desc("failures"), F.desc("timeouts"), F.desc("requests"), "endpoint"]
    return with_rank(counts, ["service_name"], order_by, "rank_no").select(
        *ENDPOINT_KEY,
        "requests",
        "errors",
        "timeouts",
        "logged_errors",
        percent("failures", "requests").alias("error_rate_pct"),
        F.col("rank_no").cast("int"),
    )


def get_failed_requests(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return deduplicated server errors, excluding timeouts."""
    return _with_timeout_flag(
        _extract_requests(lines.filter(IS_SERVER_ERROR)).distinct(), registry
    ).filter("NOT is_timeout")


def get_failure_reasons(
    lines: DataFrame, registry: DataFrame, max_per_endpoint: int = 5
) -> DataFrame:
    """Return each endpoint's latest failed requests, excluding timeouts, with their failure reasons."""
    failures = top_n_per_key(
        get_failed_requests(lines, registry),
        ENDPOINT_KEY,
        _newest_first(),
        max_per_endpoint,
    )
    return _with_failure_reasons(failures, lines).select(
        "log_id", *ENDPOINT_KEY, "ts", "reason_source", "reason"
    )


def sample_endpoint_logs(
    lines: DataFrame, registry: DataFrame, sample_size: int = 50, max_failures: int = 20
) -> DataFrame:
    """Sample each endpoint's latest requests, selecting failures first so that other requests cannot displace them."""
    candidates = top_n_per_key(
        _extract_requests(lines).distinct(),
        [*ENDPOINT_KEY, "is_error"],
        _newest_first(),
        sample_size,
    )
    endpoint_window = Window.partitionBy(*ENDPOINT_KEY)
    sampled = materialize(
        candidates.filter(f"NOT is_error OR rank_no <= {max_failures}")
        .withColumn("room", sample_size - F.count_if("is_error").over(endpoint_window))
        .filter("is_error OR rank_no <= room")
        .withColumn(
            "rank_no", F.row_number().over(endpoint_window.orderBy(*_newest_first()))
        )
        .transform(_with_timeout_flag, registry)
    )
    output_cols = ["log_id", *ENDPOINT_KEY, "rank_no", "ts", "status", "is_timeout"]
    failures = _with_failure_reasons(sampled.filter("is_error"), lines).select(
        *output_cols, "reason"
    )
    return failures.unionByName(
        sampled.filter("NOT is_error").select(*output_cols), allowMissingColumns=True
    )


def extract_headline(text: Column) -> Column:
    """Extract the most informative line of a text.

    Among lines of at least `HEADLINE_MIN_LENGTH` characters, prefer the first with a strong error keyword, then the
    first with any error keyword. Fall back to the last non-empty line.
    """
    lines = F.filter(F.transform(F.split(text, "\n"), strip), lambda line: line != "")

    def find_first_match(keywords: tuple[str, ...]) -> Column:
        matches = F.filter(
            lines,
            lambda line: (F.length(line) >= HEADLINE_MIN_LENGTH)
            & contains_any(line, keywords),
        )
        return F.get(matches, 0)

    return F.coalesce(
        find_first_match(STRONG_ERROR_KEYWORDS),
        find_first_match(ERROR_KEYWORDS),
        F.try_element_at(lines, F.lit(-1)),
    )


def with_direct_failure_reasons(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `by_note`, the server error's own message, and `by_trace`, the latest error logged on its trace."""
    latest_errors = latest_per_key(
        filter_app_errors(lines.filter(_HAS_TRACE)), _TRACE_KEY, ["ts", "log_id"]
    )
    trace_reasons = latest_errors.select(
        *_TRACE_KEY, null_if_empty("message").alias("by_trace")
    )
    requests_with_note = requests.withColumn("by_note", null_if_empty(strip("message")))
    return materialize(
        join_skewed_lookup(requests_with_note, trace_reasons, _TRACE_KEY, "left")
    )


def find_best_line_during_request(
    requests: DataFrame,
    graded_lines: DataFrame,
    grades: Sequence[int],
    sizing_rows: DataFrame,
) -> DataFrame:
    """Return each request's endpoint and the highest-priority `message` logged while it ran.

    `grades` is in priority order. A running maximum carries the latest line of each grade forward to the end of each
    request, so there is no limit on the number of lines in between.
    """
    log_events = graded_lines.selectExpr(
        "service_name",
        "unix_micros(ts) AS at",
        "0 AS is_request",
        "log_id",
        "grade",
        "message",
    )
    request_ends = requests.select(
        *ENDPOINT_KEY,
        _request_end(F.col("latency_s")).alias("at"),
        F.lit(1).alias("is_request"),
        "log_id",
        "ts",
    )
    events = log_events.filter(F.col("grade").isin(*grades)).unionByName(
        request_ends, allowMissingColumns=True
    )
    latest_by_grade = {
        f"latest_{grade}": F.expr(f"IF(grade = {grade}, struct(at, message), NULL)")
        for grade in grades
    }
    cumulative = (
        Timeline.of(
            events, ["service_name"], ["at", "is_request", "log_id"], sizing_rows
        )
        .running(maxima=latest_by_grade)
        .rows
    )
    candidates_sql = ", ".join(
        f"IF({name}.at >= unix_micros(ts), {name}.message, NULL)"
        for name in latest_by_grade
    )
    return cumulative.filter("is_request = 1").selectExpr(
        *ENDPOINT_KEY, f"coalesce({candidates_sql}) AS message"
    )


def _with_failure_reasons(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each server error's `reason` from its own message, else its trace, else the lines logged while it ran."""
    direct_reasons = with_direct_failure_reasons(requests, lines)
    context = _collect_lines_during_request(
        direct_reasons.filter("is_error AND by_note IS NULL AND by_trace IS NULL"),
        lines,
    )
    by_window = F.when(
        contains_any("text", ERROR_KEYWORDS), extract_headline(F.col("text"))
    )
    return direct_reasons.join(
        context.select("log_id", by_window.alias("by_window")), "log_id", "left"
    ).selectExpr(
        "*",
        "coalesce(by_note, by_trace, by_window) AS reason",
        """CASE WHEN by_note IS NOT NULL THEN 'note' WHEN by_trace IS NOT NULL THEN 'trace'
                WHEN by_window IS NOT NULL THEN 'window' ELSE 'none' END AS reason_source""",
    )


def _collect_lines_during_request(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Return, per request `log_id`, the `text` of the first application lines its service logged while it ran.

    A running count numbers each service's lines and gives each request the line number at its start. The request's
    context is the next `CONTEXT_LINES` lines. These span at most two pages of that size, so an equi-join on the page
    number finds them.
    """
    app_lines = lines.filter(IS_APP_LINE)
    log_events = (
        with_message(app_lines)
        .selectExpr("service_name", "ts", "1 AS is_line", "log_id", "message")
        .distinct()
    )
    request_starts = requests.select(
        "service_name",
        "ts",
        F.lit(0).alias("is_line"),
        "log_id",
        _request_end(F.col("latency_s")).alias("ends_at"),
    )
    sizing_rows = lines.filter(f"{IS_APP_LINE} OR {IS_SERVER_ERROR}")
    events = log_events.unionByName(request_starts, allowMissingColumns=True)
    timeline = Timeline.of(
        events, ["service_name"], ["ts", "is_line", "log_id"], sizing_rows
    )
    cumulative = timeline.running(
        sums={"line_no": "is_line"}, maxima={"running_until": "ends_at"}
    ).rows
    relevant_events = materialize(
        cumulative.filter("is_line = 0 OR unix_micros(ts) <= running_until")
    )

    paged_events = relevant_events.withColumn(
        "page", F.expr(f"line_no DIV {CONTEXT_LINES}")
    )
    request_pages = paged_events.filter("is_line = 0").selectExpr(
        "service_name",
        "log_id",
        "ends_at",
        "line_no AS reached",
        "explode(array(page, page + 1)) AS page",
    )
    paged_lines = paged_events.filter("is_line = 1").select(
        "service_name", "page", "line_no", "ts", "message"
    )
    # Force a sort-merge join: both sides grow with log volume and are many times larger than the compressed size
    # Spark uses to decide whether to broadcast.
    candidates = request_pages.join(paged_lines.hint("merge"), ["page", "service_name"])
    context_lines = candidates.filter(
        f"line_no - reached BETWEEN 1 AND {CONTEXT_LINES} AND unix_micros(ts) <= ends_at"
    )
    text = F.expr(
        r"array_join(sort_array(collect_list(struct(line_no, message))).message, '\n') AS text"
    )
    return context_lines.groupBy("log_id").agg(text)
