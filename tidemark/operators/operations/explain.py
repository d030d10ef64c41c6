"""Plain-language explanations of endpoint errors and suggested alert responses for on-call engineers.

Explanations are generated from fixed patterns and templates, so they are deterministic, require no model calls and
send no log text to external services.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import json
from tidemark.functions.evaluation import evaluate_once
from tidemark.functions.text import any_word_pattern, look_up, null_if_empty, strip
from tidemark.operators.operations import endpoints, logs
from tidemark.operators.operations.alerts import subject_of
from tidemark.operators.operations.endpoints import ENDPOINT_KEY, extract_headline
from tidemark.operators.relational.skew import join_skewed_lookup
from tidemark.operators.relational.top import top_n_per_key
from tidemark.session import run_concurrently, materialize

BACKGROUND_ENDPOINT = "(background)"
MAX_EXAMPLE_LENGTH = 500


class FailureCause(NamedTuple):
    """A failure category, with a regex matched against lowercased error text and a one-sentence explanation."""

    name: str
    pattern: str
    sentence: str


# The first match wins, so more specific causes come first.
FAILURE_CAUSES = (
    FailureCause(
        "memory",
        r"out of memory|memory ?(error|limit|allowance)|too much memory|\boom",
        "It ran out of memory.",
    ),
    FailureCause(
        "capacity",
        r"no (available )?instance|overloaded|at capacity",
        "It had no free instance to do the work.",
    ),
    FailureCause(
        "rate_limit",
        r"rate.?limit|too.?many.?requests|quota|(answered|status) 429",
        "An API is throttling it.",
    ),
    FailureCause(
        "database",
        r"database|\bpool\b|deadlock|\bsql|\borm\b",
        "It could not get through to its database.",
    ),
    FailureCause(
        "permission",
        r"denied|forbidden|unauthori[sz]ed",
        "It lacks permission for something it needs.",
    ),
    FailureCause(
        "timeout",
        r"timed? ?out|deadline exceeded",
        "Something it calls took too long to answer.",
    ),
    FailureCause(
        "connection",
        r"refused|unreachable|cannot reach|reset by|broke(n pipe| off)",
        "It lost a connection.",
    ),
    FailureCause(
        "lease",
        r"\blease\b|\block\b",
        "A worker lost its claim on the work it was doing.",
    ),
    FailureCause(
        "bad_input",
        r"invalid|malformed|\bpars(e|ing)\b|valueerror",
        "It got data it could not understand.",
    ),
    FailureCause(
        "missing_data",
        r"keyerror|not found|no such|nullpointer",
        "Something it looked up does not exist.",
    ),
    FailureCause(
        "vendor_error",
        r"apierror|bad gateway|upstream",
        "An API it calls returned an error.",
    ),
    FailureCause(
        "crash",
        r"traceback|exception|(?m:^\s*at \S+ \()",
        "Its own code stopped with an unhandled error.",
    ),
)

# Maps each alert type to its (usual cause, recommended first action).
PLAYBOOK = {
    "error_rate_spike": (
        "Errors rose far above the service's norm, which usually follows a new revision or a failing dependency.",
        "Find the failing route in the endpoint breakdown, and roll back if the errors began with a revision.",
    ),
    "endpoint_failure": (
        "One route fails while the rest of the service works, which points to its own code or data.",
        "Read the route's failure reasons and fix or disable it.",
    ),
    "silent_failure": (
        "The service catches errors and still answers normally, so its work may be getting lost.",
        "Read the errors attributed by trace and check whether those requests have to be repeated.",
    ),
    "host_pressure": (
        "The host is running out of memory or another resource, and processes may soon be killed.",
        "Restart or move the largest process, or resize the machine.",
    ),
    "job_failed": (
        "A task of the job's last execution ended with an error.",
        "Read the errors in that execution's log tail, fix the cause and run the job again.",
    ),
    "job_missed": (
        "The job's trigger did not start it; it may be paused or have lost its permission.",
        "Check the trigger's state and last attempt in the schedule inventory, then start the job by hand.",
    ),
    "job_stuck": (
        "The execution is probably waiting on a lock or on a call that has no timeout.",
        "See where its log stopped, then cancel and restart it.",
    ),
    "job_cancelled": (
        "A person or a deployment cancelled the execution before it finished.",
        "Confirm that this was intended, and otherwise run the job again.",
    ),
    "job_duration_drift": (
        "The job has more input than usual, or something it calls has slowed down.",
        "Compare the recent executions' input sizes and step times with older ones.",
    ),
    "api_degradation": (
        "The provider rejects many calls although its status page shows no outage, so quota or keys are suspect.",
        "Check the account's probes and limits, and slow down or fail over.",
    ),
    "cost_daily_spike": (
        "A resource was used far more than on a normal day.",
        "Look up the resource in the cost trend and stop whatever ran away.",
    ),
    "cost_budget_burn_rate": (
        "At the current pace the month's spend will use up its budget.",
        "Cut the costliest resources in the cost trend, or raise the budget.",
    ),
    "idle_sink": (
        "Several mirrored tables stopped receiving writes, which suggests that replication has stalled.",
        "Check the replication job and its connection to the source.",
    ),
    "data_freshness": (
        "The table's load has stopped, or keeps delivering old business dates.",
        "Compare its sync and data status on the freshness board, then restart the load or chase the source.",
    ),
    "data_variable_freshness": (
        "Some of the table's platforms or brands stopped reporting while others continue.",
        "Check the feeds of the late values named in the context.",
    ),
    "data_variable_coverage": (
        "Expected values are absent from the table, so a feed was dropped or renamed.",
        "Reload the missing values, or retire them if they are gone for good.",
    ),
    "data_volume": (
        "The table lost many rows, as after a truncation or an unfinished reload.",
        "Pause what reads the table and restore it from its source.",
    ),
    "data_schema_drift": (
        "The source changed the table's columns.",
        "Check the queries that read the table, and run discovery to classify it again.",
    ),
    "data_reconciliation": (
        "Two tables that used to agree now differ, so one is incomplete or holds doubles.",
        "Compare both totals in the reconciliation report and reload the side that moved.",
    ),
}
_DEFAULT_PLAYBOOK_ENTRY = (
    "No usual cause is on record for this type of alert.",
    "Start from its message and context.",
)

RECURRENCE_THRESHOLD = 2
RELATED_TYPES = 3


def describe_errors(
    evidence: DataFrame, causes: Sequence[FailureCause] = FAILURE_CAUSES
) -> DataFrame:
    """Describe each endpoint's most frequent failure cause in one sentence, with a matching log line as `example`.

    `evidence` has one row per failure, with its `text` if one was logged. Recognised causes take precedence over
    unrecognised ones, which are described by quoting their most informative line. Only the example is truncated.
    """
    fallback_cause = F.expr(r"IF(text RLIKE r'\S', 'other', 'unexplained')")
    cause = F.coalesce(
        *(F.when(F.col("lowered").rlike(rule.pattern), rule.name) for rule in causes),
        fallback_cause,
    )
    # Error texts are often identical, so aggregating them first leaves far fewer rows to match against the patterns.
    text_counts = (
        evidence.groupBy(*ENDPOINT_KEY, "text")
        .count()
        .withColumn("lowered", F.lower("text"))
    )
    cause_counts = text_counts.groupBy(*ENDPOINT_KEY, cause.alias("cause")).agg(
        F.sum("count").alias("failures_with_cause"), F.min("text").alias("text")
    )
    with_totals = cause_counts.withColumn(
        "failures", F.sum("failures_with_cause").over(Window.partitionBy(*ENDPOINT_KEY))
    )
    cause_priority = F.expr(
        "CASE cause WHEN 'unexplained' THEN 2 WHEN 'other' THEN 1 ELSE 0 END"
    )
    top_causes = top_n_per_key(
        with_totals,
        ENDPOINT_KEY,
        [cause_priority, F.desc("failures_with_cause"), "cause"],
        1,
    )

    pattern = look_up("cause", {rule.name: rule.pattern for rule in causes})
    matching_lines = F.filter(
        F.split("text", "\n"), lambda line: F.regexp_like(F.lower(line), pattern)
    )
    line = F.coalesce(strip(F.get(matching_lines, 0)), extract_headline(F.col("text")))
    example_start = F.greatest(
        F.regexp_instr(F.lower("line"), pattern) - MAX_EXAMPLE_LENGTH // 2, F.lit(1)
    )
    example = F.substring("line", example_start, MAX_EXAMPLE_LENGTH)
    description = F.coalesce(
        look_up("cause", {rule.name: rule.sentence for rule in causes}),
        F.expr("""concat('It logged "', example, '".')"""),
        F.lit("It failed without logging a reason."),
    )
    return (
        top_causes.withColumn("line", line)
        .withColumn("example", example)
        .select(
            *ENDPOINT_KEY,
            "failures",
            "cause",
            "failures_with_cause",
            description.alias("description"),
            "example",
        )
    )


def _message_priority(causes: Sequence[FailureCause]) -> Column:
    """Rank a line's `message`, lowest first: known causes in order, then error keywords, any text, and blank text."""
    patterns = (
        *(rule.pattern for rule in causes),
        any_word_pattern(endpoints.ERROR_KEYWORDS),
        r"\S",
        "",
    )
    return F.coalesce(
        *(
            F.when(F.lower("message").rlike(pattern), priority)
            for priority, pattern in enumerate(patterns)
        )
    )


def describe_endpoints(
    lines: DataFrame,
    registry: DataFrame,
    causes: Sequence[FailureCause] = FAILURE_CAUSES,
) -> DataFrame:
    """Apply `describe_errors` to failed requests, silent failures and each service's background error bursts.

    Messages are read untruncated. A burst is represented by its highest-priority line, and a request with no direct
    failure reason by the highest-priority line logged while it ran.
    """
    lines = logs.with_message(lines, length=None)

    def get_request_evidence() -> DataFrame:
        failed = endpoints.with_direct_failure_reasons(
            endpoints.get_failed_requests(lines, registry), lines
        )
        failed = failed.withColumn("text", F.coalesce("by_note", "by_trace"))
        graded_lines = lines.filter(logs.IS_APP_LINE).withColumn(
            "grade", evaluate_once(_message_priority(causes))
        )
        time_matches = endpoints.find_best_line_during_request(
            failed.filter("text IS NULL"), graded_lines, range(len(causes) + 1), lines
        )
        return (
            failed.filter("text IS NOT NULL")
            .select(*ENDPOINT_KEY, "text")
            .union(time_matches)
        )

    def get_burst_evidence() -> DataFrame:
        burst_lines = endpoints.with_burst_numbers(
            materialize(endpoints.find_background_errors(lines))
        )
        top_message = F.min(
            F.struct(_message_priority(causes), "ts", "log_id", "message")
        )["message"].alias("text")
        return (
            burst_lines.groupBy("service_name", "burst_no")
            .agg(top_message)
            .select("service_name", F.lit(BACKGROUND_ENDPOINT), "text")
        )

    request_evidence, silent_failures, burst_evidence = run_concurrently(
        lines.sparkSession,
        get_request_evidence,
        lambda: materialize(endpoints.find_silent_failures(lines)),
        get_burst_evidence,
    )
    evidence = request_evidence.union(
        silent_failures.select(*ENDPOINT_KEY, "message")
    ).union(burst_evidence)
    return describe_errors(evidence, causes)


def triage_alerts(
    pending: DataFrame,
    queue: DataFrame,
    as_of: datetime,
    lookback: timedelta = timedelta(hours=24),
    playbook: Mapping[str, tuple[str, str]] = PLAYBOOK,
) -> DataFrame:
    """Return a `likely_cause` and `next_action` for each critical alert in `pending`.

    A known incident at the alert's provider takes precedence over the playbook. Other recent alerts in `queue` for the
    same subject are used to report recurrence and related alert types.
    """
    recent_alerts = queue.filter(F.col("fired_at") > as_of - lookback)
    type_counts = (
        recent_alerts.groupBy(null_if_empty(subject_of()).alias("about"), "alert_type")
        .count()
        .filter("about IS NOT NULL")
    )
    top_types = top_n_per_key(
        type_counts, ["about"], [F.desc("count"), "alert_type"], RELATED_TYPES + 1
    )
    related_types = top_types.groupBy("about").agg(
        F.expr("sort_array(collect_list(struct(rank_no, alert_type))) AS company")
    )

    critical_alerts = json.with_parsed_json(
        pending.filter("severity = 'critical'").withColumn("about", subject_of()),
        "context_json",
    )
    usual_cause, usual_action = (
        F.coalesce(
            look_up(
                "alert_type", {name: entry[index] for name, entry in playbook.items()}
            ),
            F.lit(fallback),
        )
        for index, fallback in enumerate(_DEFAULT_PLAYBOOK_ENTRY)
    )
    with_counts = join_skewed_lookup(
        critical_alerts, type_counts, ["about", "alert_type"], "left"
    )
    enriched = join_skewed_lookup(
        with_counts, related_types, ["about"], "left"
    ).withColumns(
        {
            "repeats": F.expr("coalesce(count - 1, 0)"),
            "related": F.expr(
                f"nullif(concat_ws(', ', slice(array_remove(company.alert_type, alert_type), 1, {RELATED_TYPES})), '')"
            ),
            "context": json.value_at("doc", "", "map<string, string>"),
            "provider_down": F.expr("coalesce(provider_status != 'unknown', false)"),
            "usual_cause": usual_cause,
            "usual_action": usual_action,
        }
    )
    return enriched.selectExpr(
        "alert_id",
        "alert_type",
        "subject",
        "provider",
        "provider_status",
        "repeats",
        "related AS related_alerts",
        "concat_ws(', ', transform(map_entries(context), fact -> concat(fact.key, '=', fact.value))) AS evidence",
        f"""concat_ws(' ',
            IF(provider_down,
               concat('The provider ', provider, ' has the status ', replace(provider_status, '_', ' '),
                      IF(provider_affected != '', concat(' for ', replace(provider_affected, '|', ', ')), ''),
                      ', which is the most likely cause.'),
               usual_cause),
            IF(repeats >= {RECURRENCE_THRESHOLD}, concat('It fired ', repeats, ' other times lately.'), NULL),
            concat('It comes together with ', related, '.')) AS likely_cause""",
        f"""concat_ws(' ',
            IF(provider_down, concat('Pause or reroute calls to ', provider, ' until it recovers.'), usual_action),
            IF(provider_status = 'unknown', concat('Check ', provider, ' by hand, as its last poll failed.'), NULL),
            IF(repeats >= {RECURRENCE_THRESHOLD}, 'Tell its owner, since it keeps coming back.', NULL)) AS next_action""",
    )
