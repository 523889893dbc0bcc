"""Money expressions. Amounts stay exact to the cent from parsing through reporting."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.model import AMOUNT_TYPE, TOTAL_TYPE

NUMBER_PATTERN = r"\A[+-]?(?:\d++[.,]?\d*+|[.,]\d++)(?:[eE][+-]?\d++)?\z"
EPSILON = 1e-9
CENT = Decimal("0.01")

# Payment type labels used in reports.
SINGLE_PAYMENT = "À vista (Única)"
PAID_IN_INSTALLMENTS = "Parcelado"
PAYMENT_UNKNOWN = "Não identificado"


def is_number(text: Column) -> Column:
    """Check for numeric text, allowing a decimal point or comma but no thousands separator."""
    return text.rlike(NUMBER_PATTERN)


def parse_number(text: Column, decimal_type: str) -> Column:
    """Parse text as ``decimal_type``, returning 0 for non-numeric input and null on overflow."""
    number = F.replace(text, F.lit(","), F.lit("."))
    # A decimal cast cannot handle extreme exponents such as 1e-999999999 or 0e99.
    has_exponent = text.contains("e") | text.contains("E")
    is_near_zero = has_exponent & (F.abs(number.try_cast("double")) < EPSILON)
    should_cast = (text != "0") & is_number(text) & ~is_near_zero
    return F.when(should_cast, number.try_cast(decimal_type)).otherwise(
        F.lit(0).cast(decimal_type)
    )


def is_debit() -> Column:
    """Check whether a transaction is a charge. A zero amount is neither debit nor credit."""
    return F.col("amount_brl") > 0


def is_credit() -> Column:
    """Check whether a transaction is a refund or a bill payment."""
    return F.col("amount_brl") < 0


def is_foreign() -> Column:
    """Check whether a transaction is in USD. USD amounts are unsigned, so refunds also match."""
    return F.col("amount_usd") > 0


def payment_type() -> Column:
    """Derive the payment type label from the installment count alone."""
    count = F.col("installment_count")
    return (
        F.when(count == 1, SINGLE_PAYMENT)
        .when(count > 1, PAID_IN_INSTALLMENTS)
        .otherwise(PAYMENT_UNKNOWN)
    )


def cents(amount: Column | str = "amount_brl") -> Column:
    """Convert a single transaction amount to integer cents.

    Spark sums integers several times faster than wide decimals, and a bigint holds 92 quadrillion
    BRL. Casting through double is the cheapest conversion and is exact for twelve digits.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.rint(amount.cast("double") * 100).cast("bigint")


def from_cents(amount_cents: Column | str) -> Column:
    """Convert integer cents to a decimal total, treating null as 0."""
    return F.coalesce(amount_cents, F.lit(0)).cast("decimal(19,0)") * CENT


def total(amount: Column | str = "amount_brl", where: Column | None = None) -> Column:
    """Sum the transaction amounts matching ``where``, returning 0 if there are none."""
    return from_cents(
        F.sum(cents(amount) if where is None else F.when(where, cents(amount)))
    )


def grand_total(subtotal: Column | str = "total") -> Column:
    """Sum subtotals, which may be too large for ``total``, returning 0 if there are none."""
    return or_zero(F.sum(subtotal))


def or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def mean(amount: Column, n: Column) -> Column:
    """Divide a total by its count, rounding half away from zero to cents; null if ``n`` is 0.

    Spark's decimal ``avg`` rounds to six places first, and double rounding can be off by a cent.
    """
    return F.round(F.try_divide(amount.cast(TOTAL_TYPE), n), 2).cast(AMOUNT_TYPE)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide two positive decimals, rounding half up to ``scale`` places exactly once.

    Uses integer division because Spark loses too much precision when dividing wide decimals.
    """
    factor = 10**scale
    return (
        integer_divide(dividend * (2 * factor) + divisor, divisor * 2).cast(
            "decimal(19,0)"
        )
        / factor
    )
