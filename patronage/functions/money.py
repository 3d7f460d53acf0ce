"""Fast, exact sums of monetary amounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from patronage.functions.numeric import quoted, sql_double


@dataclass(frozen=True)
class Money:
    """SQL builder for an amount column in minor ``units``, with ``factor`` of them per major unit.

    Spark sums decimals in a wide type that is much slower than double. Doubles sum whole cents
    exactly up to 2^53, so equal totals still compare equal.
    """

    units: str
    factor: int = 1

    @classmethod
    def of(cls, frame: DataFrame, col_name: str = "item_net_amount") -> Money:
        """Build the minor-unit expression for a column. Non-decimal columns are not scaled."""
        data_type = frame.schema[col_name].dataType
        double_expr = f"double({quoted(col_name)})"
        if not isinstance(data_type, DecimalType):
            return cls(double_expr)
        return cls(
            f"rint({double_expr} * {sql_double(10**data_type.scale)})",
            10**data_type.scale,
        )

    def amount(self, units: str) -> str:
        """Return SQL that converts minor units to major units."""
        return f"({units}) / {sql_double(self.factor)}"

    def sum_units(self, where: str = "true") -> str:
        """Return SQL that sums the rows matching ``where``, in minor units. Nulls count as zero."""
        return f"coalesce(sum(if({where}, {self.units}, NULL)), 0)"

    def sum(self, where: str = "true") -> str:
        """Return SQL that sums the rows matching ``where``, in major units."""
        return self.amount(self.sum_units(where))
