"""Deployment-specific Spark settings. Pass them to spark-submit or set them on the session."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting[Value]:
    """A Spark config key with its default value and parser."""

    key: str
    default: str
    parse: Callable[[str], Value]

    def of(self, spark: SparkSession) -> Value:
        """Return the parsed value from the session config, falling back to the default."""
        return self.parse(spark.conf.get(self.key, self.default))


def _parse_name_list(text: str) -> list[str]:
    return [name.strip() for name in text.split(",")]


# Maximum number of rows per key that an operator may sort or buffer in a single task.
HOT_KEY_ROWS = Setting("spark.tidemark.hotKeyRows", "500000", int)

# Maximum measured size at which per-table settings are broadcast when joined to warehouse rows.
BROADCAST_BYTES = Setting("spark.tidemark.broadcastBytes", "67108864", int)

# Number of key buckets for a new stream. A late-arriving row triggers a read of its bucket's history.
STREAM_BUCKETS = Setting("spark.tidemark.streamBuckets", "8", int)

# Comma-separated databases whose values must not be exposed in profiles or inferred annotations.
SENSITIVE_DATABASES = Setting(
    "spark.tidemark.sensitiveDatabases", "people_hr", _parse_name_list
)

# Freshness is refreshed once per calendar day in this IANA time zone.
BUSINESS_TIME_ZONE = Setting("spark.tidemark.businessTimeZone", "Asia/Kolkata", str)
