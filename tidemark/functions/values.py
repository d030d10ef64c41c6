"""Convert warehouse values of any source type to numbers, event times or strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.clock import utc_midnight

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Supported business date formats. Each needs its own regex guard because a plain cast parses '202401' as a year
# far in the future, which would always pass freshness checks.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DAY_FIRST_DATE_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4}\z"
_EPOCH_SECONDS_PATTERN = r"^\d{9,10}\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)\d{8}\z"
_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def is_number(text: Column, unit: str = "") -> Column:
    """Return whether the text is a plain decimal with optional sign, exponent and `unit` suffix.

    Values such as 'NaN' and '1,204.50' are rejected.
    """
    return text.rlike(rf"^ *{_DECIMAL_PATTERN} *(?:{unit})?\z")


def parse_number(text: Column, unit: str = "") -> Column:
    """Parse text as a double, returning null if it does not satisfy `is_number`."""
    numeric_text = F.substring_index(text, unit, 1) if unit else text
    return F.when(is_number(text, unit), numeric_text.try_cast("double"))


def parse_event_time(col_name: str) -> Column:
    """Parse ISO, day-first, compact or epoch strings as UTC timestamps. Other formats and invalid dates yield null."""

    def midnight_sql(iso_date_sql: str) -> str:
        return (
            f"timestamp_seconds(86400L * unix_date(try_cast({iso_date_sql} AS date)))"
        )

    def to_iso_sql(year_pos: int, month_pos: int, day_pos: int) -> str:
        parts = f"substr({col_name}, {year_pos}, 4), substr({col_name}, {month_pos}, 2), substr({col_name}, {day_pos}, 2)"
        return f"concat_ws('-', {parts})"

    return F.expr(
        f"""CASE WHEN {col_name} RLIKE r'{_ISO_DATE_PATTERN}' THEN {midnight_sql(col_name)}
                 WHEN {col_name} RLIKE r'{_DAY_FIRST_DATE_PATTERN}' THEN {midnight_sql(to_iso_sql(7, 4, 1))}
                 WHEN {col_name} RLIKE r'{_EPOCH_SECONDS_PATTERN}' THEN timestamp_seconds(try_cast({col_name} AS bigint))
                 WHEN {col_name} RLIKE r'{_COMPACT_DATE_PATTERN}' THEN {midnight_sql(to_iso_sql(1, 5, 7))}
                 WHEN {col_name} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN try_cast(concat(left({col_name}, 19), 'Z') AS timestamp) END"""
    )


def numeric_to_double(value: Column, data_type: DataType) -> Column | None:
    """Cast a numeric column to double, or return None for any other data type."""
    if isinstance(data_type, (FloatType, DoubleType)):
        return finite_or_null(value.cast("double"))
    return value.cast("double") if isinstance(data_type, NumericType) else None


def keep_if_numeric(value: Column, data_type: DataType) -> Column:
    """Keep finite numbers and plain decimal strings in their original type, and replace other values with null."""
    if isinstance(data_type, StringType):
        return F.when(is_number(value), value)
    double_value = numeric_to_double(value, data_type)
    return (
        F.lit(None).cast("double")
        if double_value is None
        else F.when(double_value.isNotNull(), value)
    )


def temporal_to_timestamp(value: Column, data_type: DataType) -> Column | None:
    """Convert a date or timestamp column to a UTC timestamp, or return None for any other data type."""
    if isinstance(data_type, DateType):
        return utc_midnight(value)
    if isinstance(data_type, TimestampNTZType):
        return F.concat(value.cast("string"), F.lit("Z")).try_cast("timestamp")
    return value if isinstance(data_type, TimestampType) else None


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a column to string, formatting timestamps in UTC."""
    if isinstance(data_type, TimestampType):
        value = F.timestamp_add(
            "MICROSECOND", F.unix_micros(value), F.expr("TIMESTAMP_NTZ '1970-01-01'")
        )
    return value.cast("string")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or 0 if the denominator is zero or either is null."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.coalesce(F.try_divide(numerator * 100.0, denominator), F.lit(0.0))
