"""Small helpers for working with columns."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def with_pushdown_barrier(column: Column) -> Column:
    """Block predicate pushdown past an expensive expression so that downstream filters reuse its result.

    Catalyst inlines a projected expression into every filter that it pushes below the projection, which
    would parse a payload several times. Filters on a generator's output are not pushed below the generator.
    """
    return explode(array(column))
