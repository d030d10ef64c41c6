"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so it is evaluated once per row. Use only as a top-level column in `select` or `withColumn`.

    Predicate pushdown moves a downstream filter below the projection, inlining the expression into every predicate
    that references it. Spark cannot push such a filter through a generator, and this one yields exactly one row.
    """
    return F.stack(F.lit(1), expr)
