"""Exact decimal arithmetic on amounts and rates."""

from pyspark.sql import Column
from pyspark.sql.functions import log, when

from cambist.schemas import EUR_AMOUNT_TYPE, RATE_TYPE

EURO = "EUR"

_PLAIN_DECIMAL_PATTERN = r"\A-?[0-9]{1,11}(\.[0-9]+)?\z"
_CURRENCY_CODE_PATTERN = r"\A[A-Z]{3}\z"


def divide(amount: Column, divisor: Column) -> Column:
    """Divide to six decimal places, rounding half away from zero exactly once.

    The operands are cast to decimal types wide enough that Spark infers a result scale of six. Dividing
    at a higher scale and rounding afterwards would cause double rounding, which can change the last digit.
    """
    return amount.cast("decimal(38,8)") / divisor.cast("decimal(26,6)")


def convert_amount_to_eur(revenue: Column, currency: Column, rate: Column) -> Column:
    """Convert an amount to euros. EUR amounts pass through; other currencies return null if the rate is null."""
    return when(currency == EURO, revenue.cast(EUR_AMOUNT_TYPE)).otherwise(
        divide(revenue, rate).cast(EUR_AMOUNT_TYPE)
    )


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string consists of an optional minus sign, 1 to 11 digits and an optional fractional part."""
    return text.rlike(_PLAIN_DECIMAL_PATTERN)


def parse_rate(text: Column) -> Column:
    """Parse a plain decimal string as a rate, rounding half away from zero. Invalid input returns null."""
    return when(is_plain_decimal(text), text.try_cast(RATE_TYPE))


def is_currency_code(code: Column) -> Column:
    """Check whether a code is exactly three uppercase ASCII letters. Null input returns false."""
    return code.isNotNull() & code.rlike(_CURRENCY_CODE_PATTERN)


def log_return(rate: Column, previous_rate: Column) -> Column:
    """Compute the natural logarithm of the ratio of two positive rates.

    Rates are scaled to integer millionths, which are exact as doubles, so equal ratios produce bit-identical returns.
    """
    return log(
        (rate * 1_000_000).cast("double") / (previous_rate * 1_000_000).cast("double")
    )
