"""General-purpose column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SALT_BUCKETS = 1024


def not_null(*col_names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, supports predicate pushdown."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def indicator(condition: Column) -> Column:
    """Return 1 where `condition` is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def unique_value_or_null(col_name: str) -> Column:
    """Aggregate to the group's distinct non-null value if there is exactly one, otherwise null."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name))


def deterministic_salt(*columns: Column | str) -> Column:
    """Return a salt in [0, `SALT_BUCKETS`) for splitting skewed keys, stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALT_BUCKETS))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into multiple rows, avoiding the repeated scans of a self-union.

    Each mapping defines one output row, mapping column names to expressions or literals. All
    mappings must have the same keys in the same order.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))
