"""Build the two warehouse exports from any Spark-readable tables: the combined rows and the table inventory.

The tables can come from Parquet directories, the session catalog or JDBC; each only needs to be a DataFrame.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    LongType,
    StringType,
    StructField,
    TimestampType,
)

from tidemark.functions.names import (
    DELETE_COLUMN,
    SYNC_COLUMN,
    TABLE_KEY,
    VERSION_COLUMN,
    quote_identifier,
)
from tidemark.functions.values import as_text
from tidemark.session import apply_job_defaults, run_concurrently
from tidemark.sources import schemas, tables

_CDC_COLUMN_TYPES = {
    VERSION_COLUMN: LongType(),
    DELETE_COLUMN: ByteType(),
    SYNC_COLUMN: TimestampType(),
}

# Maps Spark types to the inventory's type names, which profiling uses to identify numeric, date and string columns.
_WAREHOUSE_TYPES = {
    "byte": "Int8",
    "short": "Int16",
    "integer": "Int32",
    "long": "Int64",
    "float": "Float32",
    "double": "Float64",
    "boolean": "Bool",
    "string": "String",
    "date": "Date32",
    "timestamp": "DateTime64(6)",
    "timestamp_ntz": "DateTime64(6)",
}


@dataclass(frozen=True)
class MonitoredTable:
    """A table to monitor. For a CDC table, specify its key and its version, delete flag and sync timestamp columns."""

    database_name: str
    table_name: str
    rows: DataFrame
    key: Sequence[str] = ()
    version_column: str = VERSION_COLUMN
    delete_column: str = DELETE_COLUMN
    sync_column: str = SYNC_COLUMN
    enum_columns: Sequence[str] = ()
    is_view: bool = False

    def standardised(self) -> DataFrame:
        """Return the rows with the CDC columns converted to their standard names and types."""
        source_columns = self.version_column, self.delete_column, self.sync_column
        df = self.rows.withColumnsRenamed(dict(zip(source_columns, _CDC_COLUMN_TYPES)))
        cdc_columns = [name for name in _CDC_COLUMN_TYPES if name in df.columns]
        return df.withColumns(
            {name: F.col(name).cast(_CDC_COLUMN_TYPES[name]) for name in cdc_columns}
        )


def list_catalog_tables(
    spark: SparkSession, databases: Iterable[str]
) -> list[MonitoredTable]:
    """List all permanent tables and views in the given databases of the session catalog."""
    return [
        MonitoredTable(
            database,
            table.name,
            spark.table(f"{quote_identifier(database)}.{quote_identifier(table.name)}"),
            is_view=table.tableType == "VIEW",
        )
        for database in databases
        for table in spark.catalog.listTables(database)
        if not table.isTemporary
    ]


def export_warehouse(
    spark: SparkSession, monitored_tables: Sequence[MonitoredTable], input_dir: str
) -> None:
    """Write `mirror_rows` and `warehouse_tables` to an input directory that does not already contain them.

    Tables are written concurrently by separate queries, since a union of thousands would be slow to plan.
    Each table gets its own partition, so that jobs can prune it and a corrupt file can be traced to its table.
    """
    apply_job_defaults(spark)
    merged_schema = _merge_schemas(monitored_tables)

    def export_table(table: MonitoredTable) -> tuple:
        partition = "/".join(
            f"{name}={_escape_partition_value(getattr(table, name))}"
            for name in TABLE_KEY
        )
        observation = Observation()
        df = _align_to_schema(table, merged_schema).observe(
            observation, F.count("*").alias("rows")
        )
        df.write.parquet(f"{input_dir}/{tables.MIRROR_ROWS.name}.parquet/{partition}")
        return _build_inventory_row(table, observation.get["rows"])

    inventory_rows = run_concurrently(
        spark, *(partial(export_table, table) for table in monitored_tables)
    )
    inventory_df = spark.createDataFrame(inventory_rows, schemas.WAREHOUSE_TABLES)
    inventory_df.write.parquet(f"{input_dir}/{tables.WAREHOUSE_TABLES.name}.parquet")


def _escape_partition_value(value: str) -> str:
    """Percent-encode special characters so the value can be used in a partition directory name."""
    return re.sub(
        r"[^\w\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", value
    )


def _merge_schemas(monitored_tables: Sequence[MonitoredTable]) -> dict[str, DataType]:
    """Merge the schemas of all tables. Columns with conflicting types fall back to string."""
    merged_schema: dict[str, DataType] = {}
    for table in monitored_tables:
        for field in table.standardised().schema:
            types_match = (
                merged_schema.setdefault(field.name, field.dataType) == field.dataType
            )
            merged_schema[field.name] = field.dataType if types_match else StringType()
    names = [name.lower() for name in (*TABLE_KEY, *merged_schema)]
    conflicts = sorted({name for name in names if names.count(name) > 1})
    if conflicts:
        raise ValueError(
            f"Rename these columns, which are reserved or differ only in case between tables: {conflicts}"
        )
    return merged_schema | _CDC_COLUMN_TYPES


def _align_to_schema(
    table: MonitoredTable, target_schema: Mapping[str, DataType]
) -> DataFrame:
    df = table.standardised()
    source_types = {field.name: field.dataType for field in df.schema}

    def align_column(name: str, data_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(data_type)
        column = F.col(quote_identifier(name))
        return (
            as_text(column, source_types[name])
            if isinstance(data_type, StringType)
            else column
        )

    return df.select(
        *(
            align_column(name, data_type).alias(name)
            for name, data_type in target_schema.items()
        )
    )


def _build_inventory_row(table: MonitoredTable, total_rows: int) -> tuple:
    def get_warehouse_type(field: StructField) -> str:
        name = _WAREHOUSE_TYPES.get(
            field.dataType.typeName(), field.dataType.simpleString().capitalize()
        )
        return f"LowCardinality({name})" if field.name in table.enum_columns else name

    engine = (
        "View" if table.is_view else "ReplacingMergeTree" if table.key else "MergeTree"
    )
    columns = [
        (field.name, get_warehouse_type(field)) for field in table.standardised().schema
    ]
    return (
        table.database_name,
        table.table_name,
        engine,
        ", ".join(table.key),
        total_rows,
        None,
        columns,
    )
