"""Parse five-field cron expressions into arrays of allowed values per field."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid range and aliases for minute, hour, day of month, month and day of week. Aliases are numbered from `low`.
_FIELD_SPECS = """array(
    named_struct('low', 0, 'high', 59, 'names', ''),
    named_struct('low', 0, 'high', 23, 'names', ''),
    named_struct('low', 1, 'high', 31, 'names', ''),
    named_struct('low', 1, 'high', 12, 'names', 'jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec'),
    named_struct('low', 0, 'high', 7, 'names', 'sun,mon,tue,wed,thu,fri,sat')
)"""
MINUTES, HOURS, MONTH_DAYS, MONTHS, WEEK_DAYS = range(5)

# One item in a comma-separated field: '*', a value or a range, with an optional step.
_ITEM_PATTERN = r"^(\*(?!-)|\w+)(?:-(\w+))?(?:/(\d+))?\z"

# Number of matching dates to consider. Yesterday's and today's fire times may all have passed, and a DST transition
# may skip those of one more day.
_CANDIDATE_DAYS = 4
# Most schedules have enough matching dates within a month. Otherwise, search the days of the next matching months.
# The worst case, 29 February, can require eight matching months after the current one.
_NEAR_SEARCH_DAYS = 30
_FAR_SEARCH_MONTHS = 10


def _split_fields(cron: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(cron), F.lit(r"\S+"), 0)


def _expand_item(item: Column, field_spec: Column) -> Column:
    low, high = field_spec["low"], field_spec["high"]

    def parse_value(token: Column) -> Column:
        alias_position = F.nullif(
            F.find_in_set(F.nullif(token, F.lit("")), field_spec["names"]), F.lit(0)
        )
        return F.coalesce(alias_position - 1 + low, token.try_cast("int"))

    start, end, step = (
        F.regexp_extract(item, _ITEM_PATTERN, group) for group in (1, 2, 3)
    )
    first = F.when(start == "*", low).otherwise(parse_value(start))
    last = (
        F.when((end == "sun") & (parse_value(end) < first), high)
        .when(end != "", parse_value(end))
        .when((start == "*") | (step != ""), high)
        .otherwise(first)
    )
    stride = F.when(step == "", 1).otherwise(step.try_cast("int"))
    return F.when(
        (low <= first) & (first <= last) & (last <= high) & (stride > 0),
        F.sequence(first, last, stride),
    )


def parse_cron(cron: Column | str) -> Column:
    """Parse a cron expression into five arrays of allowed values.

    Returns null unless there are exactly five fields. A malformed or out-of-range field yields a null array.
    """
    fields = _split_fields(cron)

    def expand_field(field: Column, field_spec: Column) -> Column:
        return F.array_distinct(
            F.flatten(
                F.transform(
                    F.split(field, ","), lambda item: _expand_item(item, field_spec)
                )
            )
        )

    return F.when(
        F.size(fields) == 5, F.zip_with(fields, F.expr(_FIELD_SPECS), expand_field)
    )


def restricts_both_day_fields(cron: Column | str) -> Column:
    """Return whether neither day field is '*', in which case a date only needs to match one of them."""
    fields = _split_fields(cron)
    return (F.get(fields, MONTH_DAYS) != "*") & (F.get(fields, WEEK_DAYS) != "*")


def _matches_date(day: Column, schedule: Column, match_either_day: Column) -> Column:
    """Return whether a date matches the month and day fields. Both 0 and 7 mean Sunday."""
    matches_month_day = F.array_contains(schedule[MONTH_DAYS], F.dayofmonth(day))
    matches_weekday = F.arrays_overlap(
        schedule[WEEK_DAYS], F.array(F.dayofweek(day) - 1, F.weekday(day) + 1)
    )
    matches_day = F.when(
        match_either_day, matches_month_day | matches_weekday
    ).otherwise(matches_month_day & matches_weekday)
    return F.array_contains(schedule[MONTHS], F.month(day)) & matches_day


def next_matching_dates(
    today: Column, schedule: Column, match_either_day: Column
) -> Column:
    """Return up to `_CANDIDATE_DAYS` matching dates from yesterday onward, or an empty array if none match.

    The next fire time is guaranteed to fall on one of these dates.
    """

    def first_matches(days: Column) -> Column:
        matching_days = F.filter(
            days,
            lambda day: (day >= today - 1)
            & _matches_date(day, schedule, match_either_day),
        )
        return F.slice(matching_days, 1, _CANDIDATE_DAYS)

    def date_range(start: Column, num_days: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), num_days - 1), lambda offset: start + offset
        )

    start_month = F.trunc(today - 1, "month")
    months = F.transform(
        F.sequence(F.lit(0), F.lit(12 * _FAR_SEARCH_MONTHS)),
        lambda offset: F.add_months(start_month, offset),
    )
    matching_months = F.slice(
        F.filter(
            months, lambda start: F.array_contains(schedule[MONTHS], F.month(start))
        ),
        1,
        _FAR_SEARCH_MONTHS,
    )
    near_matches = first_matches(date_range(today - 1, F.lit(_NEAR_SEARCH_DAYS)))
    far_matches = first_matches(
        F.flatten(
            F.transform(
                matching_months,
                lambda start: date_range(start, F.dayofmonth(F.last_day(start))),
            )
        )
    )
    return F.when(F.size(near_matches) == _CANDIDATE_DAYS, near_matches).otherwise(
        far_matches
    )


def valid_timezone_or_null(tz_name: Column) -> Column:
    """Return the name if it is a valid IANA time zone, else null. Spark's conversions fail the job on invalid names."""
    rules = F.try_reflect(
        F.lit("java.time.zone.ZoneRulesProvider"),
        F.lit("getRules"),
        tz_name,
        F.lit(False),
    )
    return F.when(rules.isNotNull(), tz_name)
