"""Reading the union of all warehouse tables in a single scan, with per-table settings.

The catalog records which columns hold each table's business date, key and segments. Looping over the tables would
take one query per table. Instead, rows are joined to their table's settings, and a CASE expression selects the column
that a setting references.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from tidemark.functions import values
from tidemark.functions.evaluation import evaluate_once
from tidemark.functions.names import (
    DELETE_COLUMN,
    SYNC_COLUMN,
    TABLE_KEY,
    VERSION_COLUMN,
    quote_identifier,
)
from tidemark.operators.relational.skew import join_salted
from tidemark.settings import BROADCAST_BYTES

IS_LIVE = f"NOT {DELETE_COLUMN} <=> 1"
MAX_PUSHDOWN_TABLES = 10_000

_Conversion = Callable[[Column, DataType], Column | None]


def drop_tombstones(rows: DataFrame) -> DataFrame:
    """Filter out tombstones. This does not deduplicate: older versions of a deleted key remain."""
    return rows.filter(IS_LIVE)


def prune_to_tables(rows: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Prefilter rows to the given tables. Rows of other tables may remain, so callers must still join to `tables_df`.

    Up to `MAX_PUSHDOWN_TABLES` table names are pushed down as a filter, so the scan can skip partitions and row groups.
    """
    table_keys = tables_df.select(*TABLE_KEY).limit(MAX_PUSHDOWN_TABLES + 1).collect()
    if len(table_keys) > MAX_PUSHDOWN_TABLES:
        return rows
    return rows.filter(
        F.col(TABLE_KEY[0]).isin({key[0] for key in table_keys})
        & F.col(TABLE_KEY[1]).isin({key[1] for key in table_keys})
    )


class TableRows:
    """Rows from multiple tables joined to `settings`, which has one row per table.

    `named` lists the settings columns that hold a column name or an array of column names. One small query finds which
    of those columns exist in `rows`, so the scan can prune the rest. It also estimates the size of the settings: they
    are broadcast if small, and otherwise a salted join spreads the rows of hot tables. A missing column reads as null.

    `frame` contains the table key, the settings, `is_live`, `row_version` and `synced_at`. Business columns are aliased
    to avoid name collisions with these, and are accessed through the methods.
    """

    def __init__(
        self,
        rows: DataFrame,
        settings: DataFrame,
        named: Sequence[str],
        how: str = "inner",
    ):
        self.types = {
            field.name: field.dataType
            for field in rows.schema
            if field.name not in TABLE_KEY
        }
        self._aliases = {name: f"_c{index}" for index, name in enumerate(self.types)}
        settings_bytes, self.used = _inspect_settings(settings, named, list(self.types))
        aliased_df = rows.selectExpr(
            *TABLE_KEY,
            f"{IS_LIVE} AS is_live",
            f"{VERSION_COLUMN} AS row_version",
            f"{SYNC_COLUMN} AS synced_at",
            *(
                f"{quote_identifier(name)} AS {alias}"
                for name, alias in self._aliases.items()
            ),
        )
        if settings_bytes <= BROADCAST_BYTES.of(rows.sparkSession):
            self.frame = aliased_df.join(F.broadcast(settings), TABLE_KEY, how)
        else:
            scanned_cols = [
                self._aliases[name] for names in self.used.values() for name in names
            ]
            self.frame = join_salted(
                aliased_df, settings, TABLE_KEY, ["synced_at", *scanned_cols], how
            )

    def column(self, name: str) -> Column:
        """Return a business column by name, or null if it does not exist."""
        return F.expr(self._aliases.get(name, "string(NULL)"))

    def text(self, setting: str, name_col: Column | None = None) -> Column:
        """Return the column a setting references, as a string. For array settings, `name_col` is the element to read."""
        return self._pick(setting, name_col, values.as_text, "string")

    def number(self, setting: str, name_col: Column | None = None) -> Column:
        """Return the column a setting references, as a double; null unless it is numeric or a plain decimal string."""
        parsed = values.parse_number(
            self._pick(setting, name_col, _keep_if_string, "string")
        )
        return F.coalesce(
            self._pick(setting, name_col, values.numeric_to_double, "double"), parsed
        )

    def with_event_time(
        self,
        rows: DataFrame,
        setting: str = "event_date_column",
        name_col: Column | None = None,
    ) -> DataFrame:
        """Add the column a setting references to rows of `frame` as `event_time`; null unless it is a recognized date."""
        text = evaluate_once(
            F.trim(self._pick(setting, name_col, _keep_if_string, "string"))
        )
        native_timestamp = self._pick(
            setting, name_col, values.temporal_to_timestamp, "timestamp"
        )
        event_time = F.coalesce(native_timestamp, values.parse_event_time("_text"))
        return rows.withColumn("_text", text).withColumn("event_time", event_time)

    def fixed_text(self, name: str) -> Column:
        """Return a business column by name, converted to a string as in `text`."""
        return values.as_text(self.column(name), self.types.get(name, StringType()))

    def fixed_number(self, name: str) -> Column:
        """Return a business column by name in its original type; null wherever `number` would be null."""
        return values.keep_if_numeric(
            self.column(name), self.types.get(name, StringType())
        )

    def listed(self, setting: str) -> dict[str, Column]:
        """Return each column an array setting references, in its original type; null for tables that do not list it."""
        return {
            f"{self._aliases[name]}_{setting}": F.when(
                F.array_contains(setting, name), self.column(name)
            )
            for name in self.used[setting]
        }

    def _pick(
        self,
        setting: str,
        name_col: Column | None,
        convert: _Conversion,
        result_type: str,
    ) -> Column:
        name_col = F.col(setting) if name_col is None else name_col
        case_expr = F.when(F.lit(False), F.expr(f"CAST(NULL AS {result_type})"))
        for candidate in self.used[setting]:
            value = convert(self.column(candidate), self.types[candidate])
            if value is not None:
                case_expr = case_expr.when(name_col == candidate, value)
        return case_expr


def _keep_if_string(value: Column, data_type: DataType) -> Column | None:
    return value if isinstance(data_type, StringType) else None


def _inspect_settings(
    settings: DataFrame, named: Sequence[str], available_cols: list[str]
) -> tuple[int, dict[str, list[str]]]:
    """Return the size of the settings in bytes and the available columns that each setting references.

    Collects one row per setting and referenced column to the driver, plus one for the size.
    """

    def build_references_expr(setting: str) -> str:
        names_expr = (
            setting
            if isinstance(settings.schema[setting].dataType, ArrayType)
            else f"array({setting})"
        )
        matched_expr = f"array_intersect(coalesce({names_expr}, array()), _available)"
        return f"transform({matched_expr}, name -> named_struct('setting', '{setting}', 'name', name, 'bytes', 0))"

    size_expr = f"octet_length(to_json(struct({', '.join(settings.columns)})))"
    array_exprs = [
        f"array(named_struct('setting', '', 'name', '', 'bytes', {size_expr}))",
        *map(build_references_expr, named),
    ]
    exploded_df = settings.withColumn("_available", F.lit(available_cols)).selectExpr(
        f"inline(concat({', '.join(array_exprs)}))"
    )
    totals = {
        (setting, name): total
        for setting, name, total in exploded_df.groupBy("setting", "name")
        .sum()
        .collect()
    }
    referenced_cols = {
        setting: [name for name in available_cols if (setting, name) in totals]
        for setting in named
    }
    return totals.get(("", ""), 0), referenced_cols


def get_required_columns(
    rows: DataFrame, settings: DataFrame, named: Sequence[str]
) -> list[str]:
    """Return the columns a scan needs to read live rows' sync times and the columns the `named` settings reference."""
    _, referenced_cols = _inspect_settings(settings, named, rows.columns)
    return [
        *TABLE_KEY,
        DELETE_COLUMN,
        SYNC_COLUMN,
        *(name for names in referenced_cols.values() for name in names),
    ]


def extract_event_times(
    rows: DataFrame, catalog_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of tables that have a business date column, with that date as `event_time`, plus `extra_cols`."""
    settings_df = catalog_df.filter("event_date_column IS NOT NULL").select(
        *TABLE_KEY, "event_date_column"
    )
    table_rows = TableRows(rows, settings_df, ["event_date_column"])
    passthrough_cols = [table_rows.column(name).alias(name) for name in extra_cols]
    return table_rows.with_event_time(table_rows.frame).select(
        *TABLE_KEY, *passthrough_cols, "is_live", "event_time"
    )
