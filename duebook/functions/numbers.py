"""Column expressions for monetary amounts and ratios.

Amounts are summed as integer cents and converted once, for output, so totals do not depend on row order.
Division by zero returns null whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    try_divide,
    when,
    zeroifnull,
)

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def to_units(cents: ColumnOrName) -> Column:
    """Convert cents to currency units without rounding."""
    return _to_column(cents).cast("double") / 100


def to_whole_units(cents: ColumnOrName) -> Column:
    """Convert cents to whole currency units, rounding half away from zero."""
    return F.round(_to_column(cents).cast("decimal(30,0)") / 100).cast("double")


def cents_to_units(*names: str) -> list[Column]:
    """Convert each ``<name>_cents`` column to currency units, aliased as ``<name>``."""
    return [to_units(f"{name}_cents").alias(name) for name in names]


def multiply_cents(cents: ColumnOrName, multiplier: ColumnOrName) -> Column:
    """Multiply an amount by ``multiplier``, using decimal arithmetic to avoid overflow."""
    return _to_column(cents).cast("decimal(20,0)") * _to_column(multiplier)


def sum_of_products(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the exact sum of ``left * right`` as a long, 0 for no rows. Overflow raises regardless of ANSI mode."""
    total = zeroifnull(F.sum(multiply_cents(left, right)))
    overflow_error = raise_error(
        concat(lit("a total does not fit in a bigint: "), total.cast("string"))
    )
    return coalesce(total.try_cast("long"), overflow_error)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts given in currency units, converting to integer cents first so the result is deterministic."""
    return to_units(F.sum(F.round(_to_column(amount) * 100).cast("decimal(28,0)")))


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows matching ``condition``; null if no rows match."""
    return F.sum(when(condition, _to_column(value)))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer floor division by a positive divisor."""
    value, divisor = _to_column(value), lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int
) -> Column:
    """Return the ratio of two integers, rounded half away from zero to ``scale`` decimal places.

    Decimal division avoids floating-point error: as a double, 201/200 is slightly below 1.005.
    """
    dividend, divisor = [
        _to_column(value).cast("decimal(24,0)") for value in (numerator, denominator)
    ]
    return F.round(try_divide(dividend, divisor), scale)


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of integers as a percentage with one or two decimals, e.g. ``1.01%``, ``12.5%`` or ``100.0%``."""
    percent = rounded_ratio(
        _to_column(numerator).cast("decimal(22,0)") * 100, denominator, 2
    )
    return concat(regexp_replace(percent.cast("string"), "0$", ""), lit("%"))
