"""Business keys: a prefix and a zero-padded number that may exceed the padding width."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, greatest, length, lit, lpad, substr

from fieldops.functions import ColumnOrName, to_column


@dataclass(frozen=True)
class KeyFormat:
    prefix: str
    width: int

    def text(self, number: ColumnOrName) -> Column:
        """Format a number as a zero-padded key without truncating it. Null input returns null."""
        digits = to_column(number).cast("string")
        width = greatest(length(digits), lit(self.width))
        return concat(lit(self.prefix), lpad(digits, width, "0"))

    def number(self, key: ColumnOrName) -> Column:
        """Extract a key's number. Sort by this: as a string, TCK1000000 precedes TCK999999."""
        return substr(to_column(key), lit(len(self.prefix) + 1)).try_cast("bigint")


# Key formats for the six entity types.
CUSTOMER_KEY = KeyFormat("CUST", 5)
ENGINEER_KEY = KeyFormat("ENG", 4)
EXCHANGE_KEY = KeyFormat("EXC", 3)
ORDER_KEY = KeyFormat("ORD", 6)
TICKET_KEY = KeyFormat("TCK", 6)
VISIT_KEY = KeyFormat("VIS", 6)
