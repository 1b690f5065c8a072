"""Column expressions shared by the jobs. All of them run in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Evaluate a condition, treating null as false."""
    return to_column(condition).eqNullSafe(True)


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide and discard the remainder. The result is exact for every 64-bit integer."""
    return call_function("div", to_column(dividend), lit(divisor))
