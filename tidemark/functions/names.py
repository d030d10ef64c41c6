"""Naming conventions and name-based classification for warehouse tables and columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key columns that identify a warehouse table and a segment within it.
TABLE_KEY = ["database_name", "table_name"]
SEGMENT_KEY = [*TABLE_KEY, "variable"]

# Metadata columns that CDC adds to every mirrored row.
VERSION_COLUMN = "_peerdb_version"
DELETE_COLUMN = "_peerdb_is_deleted"
SYNC_COLUMN = "_peerdb_synced_at"

# Patterns matched against lowercased column names.
_TECHNICAL_PATTERN = r"^(_peerdb|_sign|_ver|__)"
_AUDIT_PATTERN = r"^(_peerdb|created|updated|modified|synced|inserted)"
_IDENTIFIER_PATTERN = r"^id\z|(_id|_no|entryno)\z|^doc_"
_ENTITY_PATTERN = (
    r"campaign|ad[ _]?group|keyword|search[ _]?term|portfolio|journey|report[ _]?name|creative"
    r"|(^|[ _])(sku|asin|mat|listing|merchant)([ _]?(code|id|no))?\z"
)


def qualified_name() -> Column:
    """Return the row's qualified table name, 'database.table', as used by pointers, rules and responses."""
    return F.expr("concat(database_name, '.', table_name)")


def quote_identifier(name: str) -> str:
    """Quote a column name for use in `col` and SQL, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_technical(name: Column | str) -> Column:
    """Return whether the column is replication or storage metadata with no business meaning."""
    return F.lower(name).rlike(_TECHNICAL_PATTERN)


def is_audit(name: Column | str) -> Column:
    """Return whether the column records load or modification time rather than business event time."""
    return F.lower(name).rlike(_AUDIT_PATTERN)


def is_identifier(name: Column | str) -> Column:
    """Return whether the column identifies a single record or party."""
    return F.lower(name).rlike(_IDENTIFIER_PATTERN)


def is_entity(name: Column | str) -> Column:
    """Return whether the column holds short-lived entities, such as campaigns or SKUs, that normally go inactive."""
    return F.lower(name).rlike(_ENTITY_PATTERN)


def is_category(name: Column | str) -> Column:
    """Return whether the column holds product categories. These sell irregularly, so inactivity is not an anomaly."""
    return F.lower(name).contains("categor")
