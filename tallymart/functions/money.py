"""Exact decimal arithmetic. Results are rounded once, half away from zero.

The ``*_sql`` variants let published SQL views and DataFrame reports share one definition.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from tallymart.schema.extracts import MONEY, MONEY_DIGITS

TOTAL = "decimal(20,2)"
# For two amounts below this threshold, twice the product of their values in cents fits in a long.
_SMALL_AMOUNT = 10**7


def mean_sql(column: str, scale: int) -> str:
    """Build a SQL aggregate for the mean of the non-null values.

    Avoids ``avg``, which first rounds decimals to six places and converts integers to doubles.
    """
    quotient = f"try_divide(cast(sum({column}) AS {TOTAL}), count({column}))"
    return f"cast({quotient} AS decimal(10,{scale}))"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for one count as a percentage of another, rounded to two decimal places."""
    return f"cast(try_divide(cast(100 * {numerator} AS decimal(20,0)), {denominator}) AS decimal(5,2))"


def rounded_mean(column: str, scale: int) -> Column:
    return expr(mean_sql(column, scale))


def percent(numerator: str, denominator: str) -> Column:
    return expr(percent_sql(numerator, denominator))


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def total_or_zero(amount: Column | str) -> Column:
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents * lit(Decimal("0.01"))).cast(TOTAL)


def pro_rata(amount: str, weight: str, weight_sum: str) -> Column:
    """Prorate ``amount`` by ``weight / weight_sum``, rounded to the cent. All inputs have scale 2.

    Returns the full amount if ``weight_sum`` is null or zero, and null if the result overflows the
    money type. Cents are computed by integer division because Spark would reduce a decimal
    quotient of this precision to scale 6 before the final rounding. Decimal division is slow, so
    it is only used for amounts that could overflow a long.
    """
    amount_cents, weight_cents, sum_cents = (
        f"bigint(abs({c}) * 100)" for c in (amount, weight, weight_sum)
    )
    signed_cent = (
        f"if((({amount} < 0) != ({weight} < 0)) = ({weight_sum} < 0), 0.01, -0.01)"
    )
    product = f"({amount} * {weight})"
    divisor = f"abs({weight_sum})"
    share_cents = (
        f"cast((200 * abs({product}) + {divisor}) div (2 * {divisor}) AS decimal(12,0))"
    )
    share = expr(
        f"""CASE WHEN coalesce({weight_sum}, 0) = 0 THEN {amount}
                 WHEN greatest(abs({amount}), abs({weight}), {divisor}) < {_SMALL_AMOUNT}
                 THEN ((2 * {amount_cents} * {weight_cents} + {sum_cents}) div (2 * {sum_cents})) * {signed_cent}
                 WHEN abs({product}) < {divisor} * {10**MONEY_DIGITS} THEN {share_cents} * {signed_cent} END"""
    )
    return share.try_cast(MONEY.type)
