"""Deterministic monetary sums that are independent of row order.

Amounts arrive as doubles. Over billions of rows, floating-point error shifts a plain sum by cents
depending on partitioning and batch boundaries, so two refreshes would disagree. A *subtotal*
therefore uses fixed-point integers: the cents, split into high and low bits to avoid overflow over
a trillion rows, and the remainder in billionths. Values with no exact representation in cents (NaN,
infinities, out-of-range amounts) are summed in a separate double field.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    rint,
    shiftright,
    struct,
    when,
)

# Below this limit, a double is precise to the cent.
_EXACT_LIMIT = 9e13
_LOW_BITS = 22

_SUBTOTAL_FIELDS = ("high_cents", "low_cents", "billionths", "rest")
SUBTOTAL_TYPE = (
    "struct<high_cents: bigint, low_cents: bigint, billionths: bigint, rest: double>"
)

# Comparison tolerance: amounts that differ by less than this are considered equal.
HALF_CENT = 0.005


def finite_or_null(amount: Column | str) -> Column:
    """Return ``amount``, or null if it is NaN or infinite."""
    amount = col(amount) if isinstance(amount, str) else amount
    return when(F.abs(amount) < float("inf"), amount)


def to_subtotal(amount: Column | str) -> Column:
    """Convert an amount to a subtotal struct."""
    amount = col(amount) if isinstance(amount, str) else amount
    is_in_range = F.abs(amount) < _EXACT_LIMIT
    cents = rint(when(is_in_range, amount) * 100)
    parts = (
        shiftright(cents.cast("long"), _LOW_BITS),
        cents.cast("long").bitwiseAND(2**_LOW_BITS - 1),
        rint((amount - cents / 100) * 1e9).cast("long"),
        when(~is_in_range, amount),
    )
    return struct(*(part.alias(name) for name, part in zip(_SUBTOTAL_FIELDS, parts)))


def sum_subtotals(subtotals: Column, window: WindowSpec | None = None) -> Column:
    """Sum subtotals field by field, per group or over ``window``."""
    sums = {name: F.sum(subtotals[name]) for name in _SUBTOTAL_FIELDS}
    if window is not None:
        sums = {name: total.over(window) for name, total in sums.items()}
    return struct(*(total.alias(name) for name, total in sums.items()))


def rounded(subtotal: Column) -> Column:
    """Convert a subtotal to a double rounded half-up to cents, or null if it is empty."""
    high, low, billionths = (
        subtotal[name].cast("decimal(19,0)") for name in _SUBTOTAL_FIELDS[:3]
    )
    exact = (high * 2**_LOW_BITS + low) * expr("0.01") + billionths * expr(
        "0.000000001"
    )
    inexact = subtotal["rest"]
    return when(inexact.isNull(), F.round(exact, 2).cast("double")).otherwise(
        F.round(inexact + coalesce(exact.cast("double"), lit(0.0)), 2)
    )


def money_sum(amount: Column | str) -> Column:
    """Sum ``amount`` and round half-up to cents. Nulls are ignored and NaN propagates."""
    return rounded(sum_subtotals(to_subtotal(amount)))
