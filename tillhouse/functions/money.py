"""Exact money arithmetic. All rounding is to cents, with ties rounded away from zero (HALF_UP)."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.model import MONEY, MONEY_SUM

# Doubles can represent every integer below this bound, so integer arithmetic within it is exact.
_MAX_EXACT_DOUBLE = 1e15
_CENT = Decimal("0.01")


def _from_cents(cents: Column) -> Column:
    return (cents.cast("bigint").cast("decimal(15,0)") * F.lit(_CENT)).cast(MONEY)


def _to_cents(price: Column) -> tuple[Column, Column]:
    """Return the price in cents as a double, and whether the conversion is exact."""
    cents = F.rint(price * 100)
    return cents, (cents / 100 == price) & (F.abs(cents) < _MAX_EXACT_DOUBLE)


def to_money(price: Column) -> Column:
    """Round a price's shortest decimal representation to cents. Return null on NaN, infinity or overflow."""
    cents, is_exact = _to_cents(price)
    return F.when(is_exact, _from_cents(cents)).otherwise(price.try_cast(MONEY))


def net_total(quantity: Column, unit_price: Column, discount_pct: Column) -> Column:
    """Compute ``quantity * to_money(unit_price) * (100 - discount_pct) / 100``, rounded once.

    Quantity and discount are integers. The total is null if any input is null or the result
    overflows the money type. Typical sales use a fast path in whole hundredths of a cent, which is
    exact and much cheaper than high-precision decimals; the rest fall back to decimal arithmetic.
    """
    cents, is_exact = _to_cents(unit_price)
    cent_hundredths = quantity * cents * (100.0 - discount_pct)
    use_fast_path = is_exact & (F.abs(cent_hundredths) < _MAX_EXACT_DOUBLE)

    multiplier = F.try_multiply(
        quantity.cast("decimal(19,0)"), 100 - discount_pct.cast("decimal(19,0)")
    )
    fallback_total = F.try_multiply(multiplier, unit_price.try_cast(MONEY)).try_cast(
        "decimal(21,2)"
    ) * F.lit(_CENT)
    fast_total = _from_cents((cent_hundredths + 50 * F.signum(cent_hundredths)) / 100)
    return F.when(use_fast_path, fast_total).otherwise(fallback_total.try_cast(MONEY))


def mean_sql(amount: str, count: str) -> str:
    """Build SQL for ``amount / count`` rounded once to cents, or null if the count is 0.

    ``round(avg(x), 2)`` rounds twice and is off by a cent for some large groups, so this uses
    integer division instead.
    """
    rounding_offset = f"IF({amount} < 0, -{count}, {count})"
    return f"CAST(((200 * {amount} + {rounding_offset}) DIV NULLIF(2 * {count}, 0)) * 0.01 AS {MONEY.simpleString()})"


def coalesce_zero(amount: Column) -> Column:
    """Replace a null amount, such as an empty sum, with 0 and cast to ``MONEY_SUM``."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY_SUM)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
