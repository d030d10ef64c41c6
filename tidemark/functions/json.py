"""Strict, type-aware JSON parsing and field access using Spark's variant type.

`from_json` accepts single quotes, coerces numbers into string fields and ignores trailing content. Payloads from
vendors and language models need stricter validation. The accessors take the name of a column added by
`with_parsed_json` and a path relative to its root, such as 'status.indicator'. An empty path selects the root.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.evaluation import evaluate_once


def with_parsed_json(
    df: DataFrame, text: Column | str, output_col: str = "doc"
) -> DataFrame:
    """Add a parsed JSON column for the accessors below. It is null unless `text` is exactly one JSON value."""
    # Wrap the text in an array followed by a sentinel element to detect trailing content.
    parsed = evaluate_once(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    )
    validated = F.expr(
        f"IF(try_variant_get({output_col}, '$[1]', 'string') = 'end', {output_col}, NULL)"
    )
    return df.withColumn(output_col, parsed).withColumn(output_col, validated)


def _variant_get_sql(json_col: str, path: str, data_type: str = "variant") -> str:
    return f"try_variant_get({json_col}, '$[0]{'.' + path if path else ''}', '{data_type}')"


def _get_if_type(
    json_col: str, path: str, type_predicate: str, data_type: str
) -> Column:
    return F.expr(
        f"IF(schema_of_variant({_variant_get_sql(json_col, path)}) {type_predicate}, {_variant_get_sql(json_col, path, data_type)}, NULL)"
    )


def value_at(json_col: str, path: str, data_type: str = "string") -> Column:
    """Return the value cast to `data_type` regardless of its JSON type, or null if it is missing or the cast fails."""
    return F.expr(_variant_get_sql(json_col, path, data_type))


def text_at(json_col: str, path: str) -> Column:
    """Return the value if it is a JSON string, else null."""
    return _get_if_type(json_col, path, "= 'STRING'", "string")


def number_at(json_col: str, path: str) -> Column:
    """Return the value if it is a JSON number, else null. Quoted numbers count as strings."""
    return _get_if_type(json_col, path, "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'", "double")


def integer_at(json_col: str, path: str) -> Column:
    """Return the value if it is a JSON number with no fraction or exponent, else null."""
    return _get_if_type(json_col, path, "= 'BIGINT'", "bigint")


def boolean_at(json_col: str, path: str) -> Column:
    """Return the value if it is a JSON boolean, else null."""
    return _get_if_type(json_col, path, "= 'BOOLEAN'", "boolean")


def is_object(json_col: str, path: str = "") -> Column:
    """Return whether the value is a JSON object."""
    return F.expr(f"{_variant_get_sql(json_col, path, 'struct<>')} IS NOT NULL")
